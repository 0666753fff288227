"""Equal texts, spelling variants and aligned tokens against brute-force versions on small built tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from voltaic.llm import exact_dedup, spelling_variants, token_alignment


# ------------------------------------------------------------ equal texts

def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# The smaller limit takes the hashes in several rounds.
@pytest.mark.parametrize("filter_bytes", [exact_dedup.FILTER_BYTES, 40_000])
def test_equal_texts_keep_the_largest_key(spark, texts, filter_bytes):
    rng = random.Random(1)
    rows = [(n, text, n) for n, text in enumerate([*texts, *(f"copy {'É'[n % 2:]}" for n in range(500)),
                                                   *(f"own {rng.random()}" for _ in range(500)), "ÀBC", "Àbc", "àbc"])]
    rows += [(5000, "Twice", 0), (5000, "twice", 0), (None, "Lost", 1), (None, None, 2), (None, "only", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(5)
    found = exact_dedup.mark_copies(docs, filter_bytes=filter_bytes).collect()
    groups: dict[str, list] = {}
    for key, text, _ in rows:
        groups.setdefault(lowered(text), []).append(key)
    assert len(found) == len(rows)
    for r in found:
        keys = groups[lowered(r.text)]
        assert (r.keep_id, r.group_size) == (max((k for k in keys if k is not None), default=None), len(keys))
        assert r.text_sha256 == hashlib.sha256(lowered(r.text).encode()).hexdigest()
        assert r.doc_id == r.keep_id or not r.kept
    assert Counter(lowered(r.text) for r in found if r.kept) == Counter(groups.keys())


def test_no_texts_are_equal_in_an_empty_table(spark, no_docs, docs):
    assert exact_dedup.mark_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(docs).columns == docs.columns


# ------------------------------------------------------------ spelling variants

def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_comparing_all(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v), default=None) for w, own in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé", k=rng.randint(5, 7))) for _ in range(400)} | {"aaaaa", "aaaaaa", "aaaaaaa", "unlike"}
    counts = {word: int(3 * 2 ** rng.uniform(0, 12)) for word in sorted(words)}
    rows = [(word, n, "left out") for word, n in counts.items()]
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long, root string")).collect()
    expected = variants_by_comparing_all(counts)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form and form != root for form, root, *_ in expected.values())


def test_words_are_counted_after_slips(spark, docs, texts, no_docs):
    rows = [(n, "Étude! étude naïve_Naïve x1 ABCDE abcde" + " letter" * (n % 3)) for n in range(300)]
    rows += [(7, None), (8, ""), (None, "letter " * 4), (9, "Letter")]
    expected = Counter()
    for key, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = lowered(run)
            h = zlib.crc32(f"{key}:{word}".encode())
            expected[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    expected = {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.word: r.n for r in spelling_variants.count_words(frame, slips=True).collect()} == expected
    assert "étude" in expected and "Étude" in expected
    assert spelling_variants.group_variants(spelling_variants.count_words(no_docs)).count() == 0


# ------------------------------------------------------------ aligned tokens

def aligned_by_scanning(texts: list[str | None]) -> list[dict]:
    """Groups and links of each text, token by token, with the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_PAIRS_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES_FILE))
    words = token_alignment.read_vocabularies(folder)
    out = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = f" {text}".encode()
        if b"".join(words.bytes_a[i] for i in a) != whole or b"".join(words.bytes_b[i] for i in b) != whole:
            a = b = []
        spans = []
        for ids, tokens in ((a, words.bytes_a), (b, words.bytes_b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(tokens[i]), i))
                at += len(tokens[i])
            spans.append(own)
        cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = ["|".join(",".join(str(i) for x, y, i in own if start <= x and y <= end) for own in spans)
                  for start, end in zip([0, *cuts], cuts)]
        links = [(i, j) for x, y, i in spans[0] for u, v, j in spans[1] if x < v and u < y]
        out.append({"n_a": len(a), "n_b": len(b), "groups": groups, "links": links})
    return out


@pytest.mark.parametrize("common_share", [token_alignment.COMMON_SHARE, 0.01, 2.0])
def test_alignment_equals_a_scan_of_all_tokens(spark, texts, monkeypatch, common_share):
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", common_share)
    odd = ["<|endoftext|> and <s>", "▁mark", "  spaces   inside ", "½ ﬁ ﬀ 𝒳 ​ é é", "a", " ", "日本語のテキスト", "\n\n\ttab", "it's can't I'LL 12345,678"]
    all_texts = [t if t is None or len(t) < 3000 else t[:3000] for t in texts] + odd + odd[:1]
    rows = [(n, text, "stays", "goes") for n, text in enumerate(all_texts)] + [(None, "a", "stays", "goes")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string, n_a string").repartition(3)
    found = {r.doc_id: r for r in token_alignment.alignment_statistics(frame).collect()}
    groups = {r.doc_id: r for r in token_alignment.align(frame).collect()}
    expected = aligned_by_scanning([*all_texts, "a"])
    counts = Counter(link for e in expected for link in e["links"])
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(found) == len(groups) == len(rows)
    for key, e in zip([*range(len(all_texts)), None], expected):
        r, text = found[key], ";".join(e["groups"])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.id) == (e["n_a"], e["n_b"], len(e["groups"]), len(e["links"]), "stays")
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "") and groups[key].groups == text
        assert r.count_sum == sum(counts[link] for link in e["links"])
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in e["links"])


def test_no_texts_align_to_nothing(spark, no_docs):
    assert token_alignment.alignment_statistics(no_docs).count() == 0
    assert token_alignment.align(no_docs).count() == 0
