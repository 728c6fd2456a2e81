"""Conversation trees, ranked search and the language model against plain Python, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.llm import conversation_tree, language_model, lexical_search, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed: int, n: int) -> list[str | None]:
    """Made-up texts: nulls, empty ones, copies and a long one."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "ÉtÉ", "x-1", "river", "of", "a", f"w{rng.randint(0, 60)}"])
    made = [" ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(n)]
    return made + [None, "", " \n ", made[0], made[0], " ".join(word() for _ in range(5000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(texts(1, 80))]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


def test_tree_of_made_up_conversations(spark):
    # Turns made up for the test: one conversation is a beginning of another, two are equal, and turns repeat or lack a number.
    said = {0: "abc", 1: "ab", 2: "abd", 3: "abc", 4: "x", 70_000: "ab", 9: "aab"}
    rows = [(c, turn or None, "user", f"{t} words" if t != "x" else None) for c, text in said.items() for turn, t in enumerate(text)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody")], "conv_id long, turn long, role string, text string")
    numbered = conversation_tree.number_turns(turns.withColumn("position", F.lit("extra")))
    branched = conversation_tree.branch_off(numbered, F.lit(0).cast("long"), F.when(F.col("conv_id") == 9, 2).otherwise(0), 3)
    said[9] = "abb"
    members = defaultdict(list)
    for c in sorted(said):
        for depth in range(len(said[c]) + 1):
            members[said[c][:depth]].append(c)
    below = lambda top: [node for node in members if node.startswith(top)]
    expected = {
        (
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(x) == len(node) + 1 for x in below(node)),
            sum(len(below(x)) == 1 for x in below(node)), sum((len(members[x]) - 1) * (0 if x in ("", "x") else 2) for x in below(node)),
            sha256(",".join(str(c) for c in own if said[c] == node).encode()).hexdigest(),
        )
        for node, own in members.items()
    }
    assert {tuple(r) for r in conversation_tree.beginnings_tree(branched).collect()} == expected
    assert conversation_tree.beginnings_tree(branched.limit(0)).count() == 0


def test_long_conversations_are_numbered_in_parts(spark):
    turns = spark.range(3000).select(F.lit(5).alias("conv_id"), "id", (3000 - F.col("id")).alias("turn"), F.lit("").alias("role"), F.col("id").cast("string").alias("text"))
    numbered = conversation_tree.number_turns(turns).agg(F.count_distinct("position"), F.max("position"), F.count("*")).first()
    assert tuple(numbered) == (3000, 3000, 3000)


def test_ranked_search_equals_plain_python(spark, docs):
    items = [(1, "the River, ete"), (1, "été"), (2, "w1 w2 W3 of"), (3, None), (4, "absent"), (None, "river"), (5, "x 1 a")]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), 12).collect()
    corpus = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in enumerate(texts(1, 80))}
    documents, length = sum(map(bool, corpus.values())), sum(c.total() for c in corpus.values())
    expected = []
    for item in (1, 2, 4, 5):
        asked = set(TERM.findall(" ".join(t for i, t in items if i == item).translate(LOWER)))
        held = {t: sum(t in c for c in corpus.values()) for t in asked}
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
        scores = []
        for i, c in corpus.items():
            norm = 50 + 50 * c.total() * documents // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in asked if c[t]), i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:12], 1) if s]
    assert sorted(map(tuple, found)) == expected
    assert lexical_search.search(docs.limit(0), spark.createDataFrame(items, "item_id long, text string"), 12).count() == 0


def test_bounds_are_never_below_scores():
    corpus = [t.encode() for t in texts(2, 200) if t and WORD.search(t)]
    found = [lexical_search.terms(t) for t in corpus]
    frequency = Counter(t for x in found for t in set(x))
    asked = lexical_search.Queries({i: set(x) for i, x in enumerate(found[:20])}, frequency, len(found), sum(map(len, found)))
    for text, own in zip(corpus, found, strict=True):
        signature = np.frombuffer(lexical_search.signature(Counter(own)), np.uint8)[None]
        bounds = asked.bounds(np.array([len(own)]), signature)[:, 0]
        assert (bounds >= asked.scores(text, list(range(20)))).all()


def test_language_model_equals_plain_python(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)  # many blocks, most of which share words
    train, tune = F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 2
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, train, tune).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in enumerate(texts(1, 80))}

    def counted(ids):
        words = Counter(t for i in ids for t in tokens[i])
        return words, Counter(p for i in ids for p in zip([None, *tokens[i]], tokens[i])), words.total()

    known = len(counted([i for i in tokens if i % 5 != 1])[0])

    def estimates(i, words, pairs, total):
        for before, token in zip([None, *tokens[i]], tokens[i]):
            word = words[token] / total
            yield words[before].bit_length(), (pairs[before, token] / words[before] if words[before] else word, word, 1 / (known + 1))

    kept = counted([i for i in tokens if i % 5 not in (1, 2)])
    bucket, held = zip(*(x for i in tokens if i % 5 == 2 for x in estimates(i, *kept)))
    weights = language_model.learn_weights(np.array(bucket), np.ones(len(held)), np.array(held))
    words, pairs, total = counted([i for i in tokens if i % 5 != 1])
    for i, own in tokens.items():
        base = sum(math.log10((words[t] + 0.5) / (total + 0.5 * (known + 1))) for t in own)
        score = sum(math.log10(weights[b] @ e) for b, e in estimates(i, words, pairs, total))
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(words[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score, rel=0.02)


def test_language_model_without_training_or_rows(spark, docs):
    rows = language_model.score_texts(docs, F.lit(None).cast("boolean"), F.lit(False)).collect()
    assert len(rows) == docs.count() and all(r["n_known"] == r["train_tokens"] == r["score"] == 0 for r in rows)
    assert language_model.score_texts(docs.limit(0), F.lit(True), F.lit(False)).count() == 0


def test_mixture_weights_are_recovered():
    rng = np.random.default_rng(3)
    estimates = rng.dirichlet(np.ones(4), (3, 40_000)).transpose(1, 0, 2)  # three opinions on a choice of four
    truth = np.array([0.6, 0.3, 0.1])
    chosen = np.array([rng.choice(4, p=truth @ e) for e in estimates])
    learned = language_model.learn_weights(np.full(len(chosen), 5), np.ones(len(chosen)), estimates[np.arange(len(chosen)), :, chosen])
    assert learned[5] == pytest.approx(truth, abs=0.05)
    assert learned.sum(axis=1) == pytest.approx(np.ones(64))


@pytest.mark.parametrize("query, columns", [
    (queries.shard_documents, "doc_id size text_crc32 law shard slot grown_shard"),
    (queries.scan_secrets, "doc_id n_assign n_access n_hex base_sha256 spans n_entropy"),
    (queries.score_quality, "doc_id held_out score predicted"),
    (queries.mix_sources, "doc_id size source_size target taken"),
    (queries.dedup_near, "doc_id n_shingles component_id kept"),
    (queries.dedup_substrings, "doc_id n_bytes n_removed n_spans kept_sha256"),
    (queries.search_top_k, "query_id rank vec_id score"),
    (queries.fingerprint_documents, "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next"),
    (queries.trace_beginnings, "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"),
    (queries.search_benchmark_terms, "item_id rank doc_id score"),
    (queries.score_language, "doc_id held_out n_tokens n_known train_tokens base_score score"),
])
def test_queries_over_tables_with_odd_rows(spark, data_dir, query, columns):
    found = query(spark, f"{data_dir}/odd")
    assert found.columns == columns.split() and found.count() > 0
