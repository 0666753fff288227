"""Analytical operators: lazy ``DataFrame -> DataFrame`` functions over
readings, raw lines and the site registry."""
