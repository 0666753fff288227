"""Near duplicates, quality, leaks, encoding, licences and shards on small built tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import tiktoken

from tests.llm.conftest import sentence
from voltaic.llm.anchors import mixed
from voltaic.llm import byte_pairs, decontamination, licence_scan, near_dedup, quality, sharding, substring_dedup


def test_groups_hold_copies_and_near_copies_alone(docs, texts, no_docs):
    rows = near_dedup.group_near_duplicates(docs).collect()
    groups = {r.doc_id: r.group_id for r in rows}
    assert len(rows) == docs.count()
    assert groups[0] == groups[1] == groups[2] == 0
    lonely = [n for n, t in enumerate(texts) if n > 2 and t and t.strip()]
    # Document 4 is document 8 and a passage of an eighth of its length.
    assert [groups[n] for n in lonely] == [4 if n == 8 else n for n in lonely]
    assert near_dedup.drop_near_duplicates(docs).where("doc_id < 3").count() == 1
    assert near_dedup.group_near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_survives(spark):
    rng = random.Random(13)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    # A repeated row, copies without a key, and a lone row without one; helper-like names stay as they are.
    rows = [(1, a, 7), (1, a, 7), (2, a, 7), (None, b, 7), (3, b, 7), (None, c, 7), (None, None, 7), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(3)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a, 7), (3, b, 7), (None, c, 7), (None, None, 7)])
    # The next step finds nothing left to cut.
    cut = substring_dedup.drop_repeated_passages(kept, in_place=True)
    assert sorted(r.text or "" for r in cut.collect()) == sorted(["", a, b, c])


def edited(rng: random.Random, text: str, edits: int) -> str:
    """``text`` with made-up words in places at least ten words apart."""
    words = text.split()
    for place in rng.sample(range(5, len(words) - 5, 10), edits):
        words[place] = f"edit{rng.random()}"
    return " ".join(words)


def test_copies_alike_only_through_their_original_form_one_group(spark):
    rng = random.Random(11)
    original = sentence(rng, 400)
    # Each copy is 0.82 like the original, but about 0.7 like the others.
    rows = [(0, original), *((n, edited(rng, original, 8)) for n in range(1, 400))]
    groups = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.group_id, r.group_size) for r in groups.collect()} == {(0, 400)}


def test_pairs_are_found_among_texts_on_one_template(spark):
    rng = random.Random(12)
    template = sentence(rng, 340)
    texts = [f"{template} {sentence(rng, 60)}" for _ in range(200)]
    rows = [*enumerate(texts), *((1000 + n, edited(rng, texts[n], 2)) for n in range(30))]
    groups = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {n: n % 1000 for n, _ in rows}


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[n: n + 5]) for n in range(max(len(words) - 4, 1)))


def test_groups_equal_those_of_all_pairs_compared(spark):
    rng = random.Random(14)
    rows = []
    for _ in range(25):
        original = sentence(rng, 240)
        rows += [original, *(edited(rng, original, edits) for edits in range(1, 13, 2))]
    sets, group = [shingles(t) for t in rows], list(range(len(rows)))
    for n in range(len(rows)):
        for m in range(n):
            shared = (sets[n] & sets[m]).total()
            if shared >= 0.8 * (sets[n].total() + sets[m].total() - shared):
                low, high = sorted((group[n], group[m]))
                group = [low if g == high else g for g in group]
    assert 25 < len(set(group)) < len(rows)
    found = near_dedup.group_near_duplicates(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))


def test_signatures_estimate_weighted_similarity():
    region = mixed(np.arange(1, 1501, dtype=np.uint64))
    row = np.repeat([0, 1], 1000)
    darts = near_dedup.signatures(row, np.concatenate([region[:1000], region[500:]]), 2, 2000)
    assert abs((darts[0] == darts[1]).mean() - 1 / 3) < 0.05


def test_quality_separates_held_out_noise(spark, no_docs):
    rng = random.Random(3)
    rows = [(n, sentence(rng, 80) if n % 4 else "#$%& !!?? " * 60, "en") for n in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "", None), (902, "Zq!", "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(100)], "doc_id long, quality int")
    keep = {r.doc_id: r.keep for r in quality.classify(docs, labels).collect()}
    assert all(keep[n] == (n % 4 > 0) for n in range(100, 200))
    assert keep[900] and keep[901] and keep[902]
    assert quality.classify(no_docs, labels).count() == 0
    assert all(r.keep for r in quality.classify(docs, labels.limit(0)).collect())


def perplexity(trusted: list[str], text: str) -> float:
    """Interpolated modified Kneser-Ney by its definition, one run at a time."""
    def runs(of: str) -> list[bytes]:
        padded = b"\n" * (quality.ORDER - 1) + of.encode()
        return [padded[n: n + quality.ORDER] for n in range(len(of.encode()))]

    levels = {quality.ORDER: Counter(run for t in trusted for run in runs(t))}
    for level in range(quality.ORDER - 1, 0, -1):
        levels[level] = Counter(run[1:] for run in levels[level + 1])
    taken = {level: quality.estimate_discounts(*(sum(n == m for n in counts.values()) for m in (1, 2, 3, 4)))
             for level, counts in levels.items()}

    def chance(run: bytes) -> float:
        if not run:
            return 1 / 256
        same = [n for other, n in levels[len(run)].items() if other[:-1] == run[:-1]]
        if not same:
            return chance(run[1:])
        own, off = levels[len(run)][run], taken[len(run)]
        return (own - off[min(own, 3)] + sum(off[min(n, 3)] for n in same) * chance(run[1:])) / sum(same)

    logs = [np.log(chance(run)) for run in runs(text)]
    return float(np.exp(-np.mean(logs))) if logs else 1.0


def test_perplexity_follows_its_definition(spark, monkeypatch):
    rng = random.Random(4)
    trusted = [sentence(rng, 12) for _ in range(8)] + ["", "é\n"]
    texts = [*trusted[:2], sentence(rng, 20), "Zürich 12!", "", "a", "\x00\x00\x00", sentence(rng, 20)]
    rows = [(n, text, "kept") for n, text in enumerate([*texts, None])]
    docs = spark.createDataFrame(rows, "block long, text string, perplexity string").repartition(3, "block")
    model = quality.train(spark.createDataFrame([(t,) for t in [*trusted, None]], "text string"))
    wanted = {n: perplexity(trusted, text) for n, text in enumerate([*texts, ""])}
    for limit in (10**6, 60):
        # Small limits make many shards and copies of each.
        monkeypatch.setattr(quality, "SHARD_ENTRIES", limit)
        monkeypatch.setattr(quality, "SHARD_TEXT_BYTES", limit // 3)
        scored = quality.with_perplexity(docs, model)
        assert scored.columns == ["block", "text", "perplexity"]
        found = {r.block: r for r in scored.collect()}
        assert {n: r.text for n, r in found.items()} == {n: text for n, text, _ in rows}
        assert all(abs(found[n].perplexity / p - 1) < 0.001 for n, p in wanted.items())


def test_leaks_found_with_exchanged_words(spark, no_docs):
    rng = random.Random(5)
    items = [sentence(rng, 40) + ". " + sentence(rng, 6) for _ in range(20)]
    changed = items[1].split()
    changed[5], changed[20] = "other", "words"
    rows = [(n, sentence(rng, 300)) for n in range(60)]
    rows += [(100, f"{sentence(rng, 90)} {items[0]} {sentence(rng, 50)}"), (101, " ".join(changed)), (102, None), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.with_leaks(docs, benchmark).collect()}
    assert {d: i for d, i in found.items() if i} == {100: [0], 101: [1]} and len(found) == len(rows)
    assert decontamination.with_leaks(no_docs, benchmark).count() == 0
    assert decontamination.with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_leaks_of_hot_and_short_items_are_found(spark):
    rng = random.Random(6)
    hot, short = sentence(rng, 30), "qzx vwk"
    changed = edited(rng, hot, 2)
    rows = [(n, sentence(rng, 100)) for n in range(200)]
    rows += [(1000 + n, f"{sentence(rng, 50)} {(hot, changed)[n % 2]} {sentence(rng, 9)}") for n in range(20)]
    rows += [(2000, f"{sentence(rng, 50)} {short} {sentence(rng, 9)}"), (2001, short), (2002, "qzx"), (2003, "vwk")]
    benchmark = spark.createDataFrame([(1, hot), (2, short)], "item_id long, text string")
    leaks = decontamination.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in leaks if r.leaks}
    assert found == {**{1000 + n: [1] for n in range(20)}, 2000: [2], 2001: [2]}


def longest_common(a: list[str], b: list[str]) -> int:
    line = [0] * (len(b) + 1)
    for x in a:
        before = line
        line = [0]
        for n, y in enumerate(b):
            line.append(before[n] + 1 if x == y else max(before[n + 1], line[n]))
    return line[-1]


def test_reworded_items_are_found_as_by_comparing_all(spark):
    rng = random.Random(8)
    items = [sentence(rng, 40) for _ in range(25)]
    rows = []
    for n in range(100):
        words = rng.choice(items).split()
        # No run of five words is left of the item; the more are exchanged, the less it counts as the same.
        for place in range(n % 4, len(words), 5 - n % 3):
            words[place] = f"other{rng.random()}"
        rows.append((n, f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}"))
    wanted = {(d, i) for d, text in rows for i, item in enumerate(items)
              if longest_common(item.split(), text.split()) >= decontamination.MIN_OVERLAP * 40}
    found = decontamination.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    pairs = {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks}
    assert 50 < len(wanted) < 100 and pairs <= wanted and len(pairs) >= 0.9 * len(wanted)


def test_encoding_equals_the_whole_text_encoder(docs, no_docs):
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(byte_pairs.ranks_path(None)))
    stored = docs.coalesce(1).sortWithinPartitions("doc_id")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = byte_pairs.decode(byte_pairs.encode(stored)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == whole.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()
    assert byte_pairs.encode(no_docs).count() == 0


def test_licence_names_and_texts(spark, no_docs):
    rows = [(0, "Under the MIT  License, or the APACHE-License; mit license"), (1, None), (2, "mit"), (3, "é CC BY-NC 4.0"),
            (4, "Permission is hereby granted, free of charge, to every person obtaining a copy of this software")]
    found = {r.doc_id: r for r in licence_scan.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word) == (3, 2, 8)
    assert found[0].base_labels == "apache,mit" and found[0].score == 1.0
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].labels) == (0, 0, None, "")
    assert found[2].n_base == 0 and found[3].base_labels == "cc-by" and found[3].labels == "cc-by,cc-by-nc"
    assert found[4].base_labels == "" and found[4].labels == "mit" and 0.8 <= found[4].score < 1
    assert licence_scan.scan_licences(no_docs).count() == 0


def test_licence_places_equal_a_comparison_at_every_word(spark):
    rng = random.Random(9)
    phrases = [x.phrase.split() for x in licence_scan.LICENCES]
    vocabulary = sorted({w for p in phrases for w in p})
    rows = []
    for n in range(300):
        words = rng.choices(vocabulary, k=rng.randint(0, 12))
        for phrase in rng.sample(phrases, rng.randint(0, 3)):
            words += [w if rng.random() < 0.93 else rng.choice(vocabulary) for w in phrase] + rng.choices(vocabulary, k=2)
        rows.append((n, rng.choice((" ", "-", ".\n")).join(words).title(), "kept", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, hits int")
    for r in licence_scan.scan_licences(docs).collect():
        words, names, labels, score = re.findall("[a-z0-9]+", r.text.lower()), [], set(), 0.0
        for label, phrase, key, base in licence_scan.LICENCES:
            wanted, lead = phrase.split(), phrase[: f" {phrase} ".index(f" {key} ")].count(" ")
            for at in range(len(words)):
                share = sum(a == b for a, b in zip(wanted, words[at:])) / len(wanted)
                stands = words[at + lead: at + lead + len(key.split())] == key.split()
                if stands and share >= (1 if base else licence_scan.MIN_SHARE):
                    names += [(at, label)] if base else []
                    labels.add(label)
                    score = max(score, share)
        assert (r.n_words, r.n_base, r.words, r.hits) == (len(words), len(names), "kept", 1)
        assert (r.first_word, r.last_word) == ((min(names)[0], max(names)[0]) if names else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in names})) and r.labels == ",".join(sorted(labels))
        assert abs(r.score - score) < 1e-12


def test_shards_equal_splitting_one_bucket_at_a_time(spark):
    rng = random.Random(10)
    rows = [(n, "x" * rng.choice((1, 10, 100, 900)), "kept", 5) for n in range(400)] + [(7, "y" * 700, "kept", 5)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, cell0 int").repartition(3)
    hashes = {(r.doc_id, r.text): r.h for r in docs.selectExpr("doc_id", "text", "xxhash64(doc_id, text) AS h").collect()}
    wanted, buckets = {}, {"": rows}
    while buckets:
        name, own = buckets.popitem()
        bits = {row: f"{hashes[row[:2]] % 2**64:064b}" for row in own}
        if sum(len(row[1]) for row in own) <= 1000 or len(set(bits.values())) == 1:
            wanted |= {row[:2]: name for row in own}
        else:
            buckets |= {name + bit: part for bit in "01" if (part := [row for row in own if bits[row][len(name)] == bit])}
    found = sharding.assign_shards(docs, max_bytes=1000)
    assert found.columns == [*docs.columns, "bytes", "shard", "shard_bytes"]
    shards = found.collect()
    assert len(shards) == len(rows) and all((r.hash, r.cell0) == ("kept", 5) for r in shards)
    assert {(r.doc_id, r.text): r.shard for r in shards} == wanted


def test_shards_fit_their_limit(docs, no_docs):
    rows = sharding.assign_shards(docs, max_bytes=3000).collect()
    assert len(rows) == docs.count()
    shards: dict[str, list] = {}
    for r in rows:
        assert re.fullmatch("[01]*", r.shard) and r.bytes == len((r.text or "").encode())
        shards.setdefault(r.shard, []).append(r)
    for own in shards.values():
        total = sum(r.bytes for r in own)
        assert total == own[0].shard_bytes and (total <= 3000 or len({(r.doc_id, r.text) for r in own}) == 1)
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(no_docs).count() == 0
