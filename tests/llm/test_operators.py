"""Every corpus operator against a plain computation over a few rows, odd ones included.

All texts, labels, urls and pages here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from stockpulse.llm import language_model, packing
from stockpulse.llm.attention import AttentionModel
from stockpulse.llm.contamination import contamination
from stockpulse.llm.fingerprints import code_points, common_extension, fingerprints_with_edits, likeness, prefix_hashes
from stockpulse.llm.language_model import score_texts
from stockpulse.llm.near_duplicates import near_duplicates
from stockpulse.llm.packing import pack_documents
from stockpulse.llm.page_text import extract_text, features, text_blocks, trained_tree
from stockpulse.llm.quality import score_quality
from stockpulse.llm.token_files import TokenFile, read_documents, write_token_files
from stockpulse.llm.toxicity import BlockMaxIndex, score_toxicity
from stockpulse.llm.url_rules import judge_urls
from stockpulse.llm.words import WordBpe, tokenizer_text

END = 2
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "tav") for b in ("ro", "den", "li", "po", "sk", "um", "é")]


def passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", "  ", "one", "One", "a\tb\n c", "日本語 texte ’ ́x", passage(1, 4000), passage(2, 60), passage(2, 60)]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_text("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies and copies, with columns whose names the operators use inside."""
    base = passage(3, 100).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in (0, 50, 99)]
    rows = [(3 * k, text, "x", k) for k, text in enumerate([*ODD, " ".join(base), *near])]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, node int").repartition(3).cache()


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_token_files_hold_every_id_in_order(docs, scratch, vocabulary):
    shards = write_token_files(docs, scratch + "/tokens", vocabulary, END, length=16, partitions=3)
    found = read_documents(shards, lambda ids: {"ids": ids.tolist()}, "ids array<long>").orderBy("start").collect()
    encoder, at = WordBpe(vocabulary).tokenizer, 0
    for row, doc in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = encoder.encode(doc.text or "", add_special_tokens=False).ids + [END]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc.doc_id, at, len(ids), ids)
        at += len(ids)
    ids, mask = TokenFile(shards.orderBy("shard").first().path).sequence(0)
    assert len(ids) == len(mask) == 16


def test_marks_in_capitals_are_ordinary_text(vocabulary):
    rows = ["Ein <|ENDOFTEXT|> und <|endoftext|> im Text<|StartOfText|>", None, "ÄRGER, plain <| Text"]
    encoder = WordBpe(vocabulary)
    bounds, ids = encoder.encode(pa.array(rows), END)
    for k, row in enumerate(rows):
        expected = encoder.tokenizer.encode(row or "", add_special_tokens=False).ids + [END]
        assert ids[bounds[k] : bounds[k + 1]].tolist() == expected


def test_fingerprints(docs):
    found = {r.doc_id: r for r in fingerprints_with_edits(docs, 3).collect()}
    ordered = docs.orderBy("doc_id").collect()
    assert len(found) == len(ordered)
    assert found[24].fingerprint == found[27].fingerprint != found[21].fingerprint
    assert found[24].near_next == 1.0 and 0.7 <= found[21].near_edited <= 0.75
    one, other = (prefix_hashes(code_points(t)) for t in ("xxhello world", "hello worm"))
    assert common_extension(one, 2, other, 0) == 9
    assert likeness(found[0].fingerprint, found[3].fingerprint) == 1.0


def test_near_duplicates(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {k: k for k in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle=4).collect()}
    assert found == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_contamination(spark, docs):
    item = passage(2, 60).split()
    items = frame(spark, [(1, " ".join(item[10:30])), (2, "ONE"), (3, None), (1, " ".join(item[10:30]))], "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect()}
    assert found[24] == found[27] == (60, 20, ["1"], True)
    assert found[9] == found[12] == (1, 1, ["2"], True)
    assert found[0] == found[3] == (0, 0, [], False) and found[30][1:] == (0, [], False)
    moved = frame(spark, [(7, " ".join([*item[10:20], "extra", *item[20:30]]))], "doc_id long, text string")
    assert contamination(moved, items).first().n_hit == 0
    assert contamination(moved, items, slop=1).first().n_hit == 21


def test_packing_takes_every_id_once(docs, vocabulary):
    pieces = pack_documents(docs, vocabulary, end_id=1, length=64).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 64
    assert pieces.doc_id.nunique() == docs.count()
    assert (pieces.groupby("sequence_id").length.sum() < 64).sum() <= 1


def test_related_documents_share_sequences_in_many_shards(spark, vocabulary, monkeypatch):
    subjects = [sorted(set(passage(100 + k, 400).split()))[k::12] for k in range(12)]
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(subjects[k % 12], k=40))) for k in range(480)]
    rows += [(k, passage(7, 40)) for k in range(480, 720)]  # copies, too many for one shard
    monkeypatch.setattr(packing, "SHARD_TOKENS", 6000)
    pieces = pack_documents(frame(spark, rows, "doc_id long, text string"), vocabulary, end_id=1, length=512).toPandas()
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum() and pieces.doc_id.nunique() == 720
    shards = pieces.assign(shard=pieces.sequence_id // 2**32).groupby("shard").length.sum()
    assert len(shards) > 8 and shards.max() < 3 * 6000
    own = pieces[pieces.doc_id < 480]
    most = own.groupby("sequence_id").doc_id.agg(lambda ids: (ids % 12).value_counts().iloc[0]).sum()
    assert most > 0.8 * len(own)


def test_language_model(spark, docs, vocabulary):
    found = {r.doc_id: r for r in score_texts(docs, vocabulary, F.col("doc_id") != 30, sample=20).collect()}
    assert found[0].n_tokens == found[0].n_known == 1 and found[21].n_tokens == 4001
    assert all(r.score < 0 and np.isfinite(r.score) for r in found.values())
    assert found[24].score == pytest.approx(found[27].score, rel=1e-7)  # the same text at another place

    def tokens(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return [w for w in re.split(r"[ \t-\r]+", lower) if w] + [None]

    texts = {r.doc_id: r.text for r in docs.collect()}
    seen = Counter(t for k, text in texts.items() if k != 30 for t in tokens(text))
    total, distinct = seen.total(), len(seen) - 1
    for k, text in texts.items():
        expected = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 2))) for t in tokens(text))
        assert (found[k].train_tokens, found[k].base_score) == (total, pytest.approx(expected, rel=1e-9))


def test_score_depends_on_the_text_alone():
    stream = np.random.default_rng(1).integers(0, 50, 3000)
    stream[::97] = 50
    model = AttentionModel(51, 50).fit(stream, np.bincount(stream, minlength=51), updates=20)
    alone = model.log_probabilities(stream[98:195])
    assert np.allclose(model.log_probabilities(stream)[98:195], alone, atol=1e-6)


def test_scores_count_rare_words_as_common_ones(docs, vocabulary, monkeypatch):
    learn = F.col("doc_id") != 30
    one = {r.doc_id: r for r in score_texts(docs, vocabulary, learn, sample=20).collect()}
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    for r in score_texts(docs, vocabulary, learn, sample=20).collect():
        assert (r.n_tokens, r.n_known) == (one[r.doc_id].n_tokens, one[r.doc_id].n_known)
        assert (r.base_score, r.score) == pytest.approx((one[r.doc_id].base_score, one[r.doc_id].score), rel=1e-4)


def test_attention_sees_only_what_came_before():
    stream = np.random.default_rng(1).integers(0, 50, 3000)
    stream[::97] = 50
    model = AttentionModel(51, 50).fit(stream, np.bincount(stream, minlength=51), updates=5)
    changed = stream[:200].copy()
    changed[150:] = 7
    one, other = model.log_probabilities(stream[:200]), model.log_probabilities(changed)
    assert np.allclose(one[:150], other[:150], atol=1e-5)
    assert np.allclose(model.log_probabilities(stream, step=64), model.log_probabilities(stream), atol=1e-4)


def test_classifiers_on_held_out_texts(spark):
    def text(k):
        junk = " ".join(w + "###" for w in passage(k, 60).split())
        return junk if k % 3 == 0 else passage(k, 60) + (" dreckig" if k % 3 == 1 else "")

    rows = [(k, text(k), int(k % 3 != 0), int(k % 3 == 1)) for k in range(240)]
    table = frame(spark, rows, "doc_id long, text string, quality int, toxic int")
    learn = F.col("doc_id") < 180
    for score, label in ((score_quality, "quality"), (score_toxicity, "toxic")):
        found = score(table.drop("quality", "toxic"), table, learn).join(table, "doc_id").where(~learn).collect()
        assert np.mean([(r.score >= 0.5) == r[label] for r in found]) > 0.95


def test_pipeline_decides_by_document_not_by_id(spark, scratch):
    junk = " ".join(w + "###" for w in passage(5, 60).split())
    known = [(k, junk + str(k) if k % 2 else passage(k, 60)) for k in range(100, 220)]
    rows = [(None, passage(1, 60)), (None, passage(2, 60)), (None, junk), (7, passage(3, 60)), (7, passage(4, 60)), (8, None), (9, " ")]
    rows += [(6, passage(3, 60) + " neu"), (6, passage(3, 60) + " neu")]
    docs = frame(spark, rows + known, "doc_id long, text string")
    frame(spark, [(k, 1 - k % 2, 0) for k, _ in known], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good = corpus_pipeline.drop_low_quality(spark, docs, scratch).where("doc_id IS NULL OR doc_id < 100")
    assert sorted(map(str, good.collect())) == sorted(str(Row(doc_id=k, text=t)) for k, t in rows if t != junk)
    once = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows, "doc_id long, text string"), scratch)
    assert sorted(map(str, once.collect())) == sorted(str(Row(doc_id=k, text=t)) for k, t in rows[:3] + rows[4:8])


def test_block_max_search_is_exact():
    rng = np.random.default_rng(2)
    dense = rng.random((500, 20)) * (rng.random((500, 20)) < 0.2) + 0.0
    dense[:, 0] += 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex.build([{t: w for t, w in enumerate(v) if w} for v in dense], 20)
    for query in dense[:20]:
        _, cosines = index.nearest({t: w for t, w in enumerate(query) if w}, 10)
        assert np.allclose(cosines, np.sort(dense @ query)[::-1][:10])


def test_page_text_and_urls(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>One.<p>Two\n <b>three</b></article><div class='cookie-notice'>We use cookies</div><script>var a='</p>'</script>"
    )
    pages = frame(spark, [(1, "http://a.B.org/x?y", page), (2, None, None), (3, "b.org", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "A & B One. Two three", 2: "", 3: ""}
    rules = [("org", "/", "block"), ("b.org", "/x", "allow")]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark, pages, rules).collect()}
    assert found == {1: ("a.b.org", "/x", "b.org/x", "allow"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow")}


@pytest.mark.parametrize("before, after", [
    ("<body><div style='overflow:hidden' data-id=share><article>", "</article></div>"),
    ("<body><article class='post comments-open'>", "</article>"),
    ("<body><main><h1>Title</h1><article class='post share'>", "</article></main>"),
    ("<body><div class='sidebar-right'><article>", "</article></div>"),
    ("<body><div class='post comments-open'>", "</div>"),
    ("<body><div class=has-sidebar>", "</div>"),
    ("<head><title>t</title><meta charset=utf-8><body><article>", "</article>"),
    ("<body><article><svg/><iframe src='x' />", "</article>"),
    ("<body><article><canvas>", "</article>"),
    ("<body><p class=share>Share<article>", "</article>"),
])
def test_articles_on_odd_pages_are_kept_whole(before, after):
    first, second = passage(1, 60), passage(2, 60)
    comments = f"<div class=comments><article class=comment><p>{passage(3, 90)}</article></div><div hidden>{passage(4, 60)}</div>"
    blocks = text_blocks(f"<html>{before}<p>{first}<p>{second}</p>{after}{comments}")
    text = " ".join(b.text for b, keep in zip(blocks, trained_tree().predict(features(blocks))) if keep)
    assert text.removeprefix("Title ") == f"{first} {second}"


def test_empty_tables(spark, scratch, vocabulary):
    none = frame(spark, [], "doc_id long, text string")
    labels = frame(spark, [], "doc_id long, quality int, toxic int")
    items = frame(spark, [], "item_id int, text string")
    pages = frame(spark, [], "page_id long, url string, html string")
    yes = F.lit(True)
    results = [
        contamination(none, items), near_duplicates(none), fingerprints_with_edits(none), pack_documents(none, vocabulary, 1),
        score_quality(none, labels, yes), score_toxicity(none, labels, yes), extract_text(pages), judge_urls(spark, pages, []),
        read_documents(write_token_files(none, scratch, vocabulary, END), lambda ids: {}, "more int"),
        score_texts(none, vocabulary, yes),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert pa.types.is_int64(results[0].toArrow()["doc_id"].type)


@pytest.mark.parametrize(
    ("tail", "expected"),
    [("a <b " * 200_000, "a <b"), ("x<!-- gone <p> gone", "x"), ("x<!-- gone", "x"), ("x <!-- gone --> y", "x y"), ("1 < 2", "1 < 2")],
)
def test_ends_of_pages_without_closed_tags(tail, expected):
    start = time.process_time()
    text = " ".join(b.text for b in text_blocks(f"<p>{tail}"))
    assert text.startswith(expected) and "gone" not in text
    assert time.process_time() - start < 5
