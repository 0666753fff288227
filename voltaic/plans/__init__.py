"""End-to-end jobs over a folder of landed tables, and the composite reports
and loads built from the operators."""
