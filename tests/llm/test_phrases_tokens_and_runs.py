"""Phrases, token counts and periodic runs against plain implementations."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from kestrel.llm import collocations, periodic_runs, queries, token_counts


# --- token counts

@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKEN_MODEL)


def test_tokens_equal_the_tokenizer(model_file):
    draw = random.Random(1)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.vocab_size())]
    texts = ["", " ", " " * 1000, "a" * 5000, "ab" * 3000, "illing" * 400, "日本語中文字" * 300, "<s></s><unk>▁x ▁▁y",
             "\x00\x01\n\t\r\n", "é́😀\U0010ffff", "  \xa0x", "x " * 9 + " " * 37 + "y", "=-" * 999]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 12))) for _ in range(5000)]
    texts += ["".join(draw.choice("ab tion   e▁\n") for _ in range(draw.randint(1, 900))) for _ in range(500)]
    found = token_counts.count_texts(texts, token_counts.read_vocabulary(model_file), {})
    assert found == [len(ids) for ids in model.encode(texts, num_threads=1)]


def test_tokens_of_odd_rows(spark, model_file, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    monkeypatch.setattr(token_counts, "TOGETHER", 10)
    rows = [(1, None, 5), (1, "", 5), (2, "two words", 5), (2, "two words", 5), (None, "long " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    count = token_counts.token_count("text", token_counts.read_vocabulary(model_file))
    found = [row["n"] for row in docs.select(count.alias("n")).collect()]
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert found == [len(model.encode(row[1] or "", num_threads=1)) for row in rows]
    assert docs.limit(0).select(count).count() == 0


# --- phrases

def plain_collocations(rows, max_words, min_count, keep):
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [word for word in re.split("[ \t]+", piece) if word]
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                found.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    phrases = {key: n for key, n in found.items() if n >= min_count and len(key[1]) > 1}
    inside = {(lang, words[i:j]) for (lang, words), n in phrases.items() for i in range(len(words))
              for j in range(i + 2, len(words) + 1) if j - i < len(words) and 100 * n >= 50 * found[lang, words[i:j]]}
    best = {}
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            score, cut = min((10**6 * a * a // (found[lang, words[:k]] * found[lang, words[k:]]), k)
                             for k in range(1, len(words)))
            best.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), found[lang, words[:cut]], found[lang, words[cut:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, own in best.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:keep], 1))


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_plain_counting(spark, monkeypatch, max_words):
    for name, value in [("STRETCH", 500), ("TILE_BITS", 3), ("FREQUENT", 5)]:
        monkeypatch.setattr(collocations, name, value)
    draw = random.Random(7)
    words = ["Straße", "the", "The", "é", "a\x1cb", "x" * 150, "new", "york", "city", "of", "\xa0", "\x00"]
    text = ["".join(draw.choices(words, range(1, 13))[0] + draw.choice([" ", " ", "\t ", ", ", "\x0b"]) for _ in range(60))
            for _ in range(80)]
    rows = [(draw.choice(["en", "de", None]), own) for own in text] + [("fr", None), ("fr", ""), ("en", ". !"), ("en", text[0])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    found = collocations.collocations(docs, max_words=max_words, min_count=4, keep=30)
    expected = plain_collocations(rows, max_words, 4, 30)
    assert len(expected) == 90 and sorted(map(tuple, found.collect())) == expected


def test_collocations_of_a_table_and_of_none(spark, sf_mid, sf_small):
    rows = spark.read.parquet(f"{sf_mid}/documents.parquet").select("lang", "text").collect()
    found = sorted(map(tuple, queries.phrases_of_documents(spark, sf_mid).collect()))
    assert found and found == plain_collocations(rows, 3, 10, 2000)
    assert collocations.collocations(spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)).count() == 0


# --- periodic runs

def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            own = words[start:at]
            if len(own) >= max(6, 4 * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, len(own), period))
            at = max(at, start + period) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    draw = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 8)):
            letters, size, own = draw.choice([1, 2, 2, 3, 20]), draw.choice([0, 5, 40, 150, 400]), []
            while len(own) < size:
                root = [draw.randrange(letters) for _ in range(draw.randint(1, 40))]
                own += (root * draw.randint(1, 7))[:-draw.randint(1, len(root))]
            texts.append(own)
        found = periodic_runs.find_runs([np.array(own, dtype=np.int64) for own in texts])
        assert found == [plain_runs(own) for own in texts]


def test_runs_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TOGETHER", 10)
    loop = "so it goes " * 5
    rows = [(1, None, 0), (2, " \n", 0), (3, loop, 0), (3, loop, 0), (None, f"x {loop}\ty", 0), (5, "a " * 100_000, 0), (6, "é b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = docs.select(periodic_runs.periodic_runs("text").alias("f")).select("f.*").collect()
    assert [row["text"] for row in found] == ["", "", "so it goes", "so it goes", "x so it goes y", "a", "é b"]
    assert [[tuple(run) for run in row["runs"]] for row in found] == [
        [], [], [(0, 15, 3)], [(0, 15, 3)], [(1, 15, 3)], [(0, 100_000, 1)], []]
    assert found[1]["strongest"] is None and tuple(found[4]["strongest"]) == (1, 15, 3)
    digests = {row["doc_id"]: row for row in queries.runs_of_documents(docs.filter("doc_id in (1, 5)")).collect()}
    assert digests[5]["exponent_milli"] == 100_000_000 and digests[1]["exponent_milli"] is None
    assert docs.limit(0).select(periodic_runs.periodic_runs("text")).count() == 0
    assert docs.filter("doc_id = 5").select(F.sha2(F.lit("0,100000,1\n"), 256)).first()[0] == digests[5]["runs_sha256"]
