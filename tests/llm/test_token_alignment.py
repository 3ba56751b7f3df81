"""Token alignment against a walk over both tokenizers' tokens, one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cinetally.llm import token_alignment
from cinetally.llm.token_alignment import TokenizerPair, align_texts, count_pairs, score_alignments

SCHEMA = "doc_id long, text string, row string, pairs string"  # the last two clash with inner names


@pytest.fixture(scope="module")
def paths():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: NULL, empty, white space, other scripts, a special token's name, very long, and repeated."""
    rng = random.Random(2)
    common = ["the", "quick", "Überraschung", "naïve", "don't", "2024", "漢字", "🙂🙃", "  ", "\n\n", "<|endoftext|>", "<0x41>", "</s>", "ab\tc"]
    texts = [None, "", " ", "a", "▁ is no space", " " * 70000, " x\r\n", "word " * 20000, "aaaa" * 3000]
    texts += [" ".join(rng.choices(common, k=rng.randrange(1, 60))) for _ in range(60)]
    return [(i, t, "x", "y") for i, t in enumerate(texts)] + [(9, texts[9], "x", "y"), (None, texts[10], "x", "y")]


def by_walking(rows, paths):
    """The expected values per row, and the number of texts of every pair."""
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    pair = TokenizerPair.load(*paths)
    texts, walked = Counter(), []
    for number, text, *_ in rows:
        links, groups = [], []
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        cut = [[tokens[i] for i in ids] for tokens, ids in ((pair.first_bytes, a), (pair.second_bytes, b))]
        if {b"".join(c) for c in cut} != {f" {text}".encode()}:
            a = b = []
        i = j = end_a = end_b = 0
        while i < len(a):
            if end_a == end_b:
                groups.append(([], []))
                links.append((a[i], b[j]))
                groups[-1][0].append(a[i])
                groups[-1][1].append(b[j])
                end_a, end_b = end_a + len(cut[0][i]), end_b + len(cut[1][j])
            elif end_a < end_b:
                i += 1
                end_a += len(cut[0][i])
                groups[-1][0].append(a[i])
                links.append((a[i], b[j]))
            else:
                j += 1
                end_b += len(cut[1][j])
                groups[-1][1].append(b[j])
                links.append((a[i], b[j]))
            if end_a == end_b:
                i, j = i + 1, j + 1
        texts.update(set(links))
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        walked.append((number, len(a), len(b), len(groups), links, written))
    most = defaultdict(int)
    for (one, _), n in texts.items():
        most[one] = max(most[one], n)
    expected = [
        (number, n_a, n_b, n_groups, len(links), sum(texts[x] == most[x[0]] for x in links), sum(texts[x] for x in links), written)
        for number, n_a, n_b, n_groups, links, written in walked
    ]
    return expected, texts


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20])
def test_alignment_matches_a_walk_over_the_tokens(spark, rows, paths, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # few frequent pairs: most counts come from the join
    pair = TokenizerPair.load(*paths)
    aligned = align_texts(spark.createDataFrame(rows, SCHEMA), pair, keep_groups=True)
    counts = count_pairs(aligned, pair)
    expected, texts = by_walking(rows, paths)
    assert {(r.a, r.b): r.texts for r in counts.collect()} == texts
    found = score_alignments(aligned, counts, pair).collect()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(tuple(r[n] for n in names) for r in found) == Counter(expected)
    assert all(r.groups_sha256 == (r.groups and hashlib.sha256(r.groups.encode()).hexdigest()) for r in found)


def test_an_empty_table_gives_no_rows(spark, rows, paths):
    pair = TokenizerPair.load(*paths)
    aligned = align_texts(spark.createDataFrame(rows[:1], SCHEMA).where("false"), pair)
    assert score_alignments(aligned, count_pairs(aligned, pair), pair).count() == 0
