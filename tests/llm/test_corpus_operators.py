"""Corpus operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm import credentials, mixing, near_duplicates, neighbours, packing, private_data, pseudo_likelihood, quality, repeats, token_files
from pregao.llm.encoding import vocabulary
from pregao.llm.queries import pieces_model
from pregao.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, quality string"


def _prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("an", "er", "ti", "on", "the", "é")) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _prose(1)
    edited = base.split()
    edited[40] = "other"
    found = {i: _prose(100 + i) for i in range(20, 40)}
    return {1: base, 2: base, 3: " ".join(edited), 4: None, 5: "", 6: " \n ", 7: "one two", 8: "ONE two", 9: "x" * 30_000, 10: _prose(2) + base[50:200], **found}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", "clashes") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_packing_is_gapless_and_within_size(docs, texts, spark):
    from tokenizers import Tokenizer

    content = vocabulary("byte_bpe_50k.json")
    rows = packing.packed_documents(docs, content, size=64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    plain = Tokenizer.from_str(content)
    for i, text in texts.items():
        assert sum(r.length for r in rows if r.doc_id == i) == len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    assert packing.packed_documents(docs.limit(0), content).count() == 0


def test_plan_reaches_the_bound_where_pieces_fit():
    plan = packing.plan_sequences({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, size=10)
    assert sum(n for _, n in plan) == 4
    assert sum(len(f) * n for f, n in plan) == 9


def test_plan_is_complete_however_short_the_search():
    counts = {length: 1 + length % 3 for length in range(1, 600)}
    plan = packing.plan_sequences(counts, size=1000, nodes=5)
    found = {}
    for filling, times in plan:
        assert sum(filling) <= 1000
        for length in filling:
            found[length] = found.get(length, 0) + times
    assert found == counts


def _plain_best_fit(counts: dict[int, int], size: int) -> int:
    rooms: list[int] = []
    for length in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_needs_no_more_sequences_than_best_fit(seed):
    draw = random.Random(seed)
    counts = {}
    for _ in range(400):
        length = min(1024, int(draw.lognormvariate(5.5 + seed / 10, 0.8)) + 1)
        counts[length] = counts.get(length, 0) + 1
    plan, found = packing.plan_sequences(counts, nodes=300), {}
    for filling, times in plan:
        assert sum(filling) <= 1024
        for length in filling:
            found[length] = found.get(length, 0) + times
    assert found == counts
    assert sum(n for _, n in packing.best_fit(counts, 1024)) == _plain_best_fit(counts, 1024)
    assert sum(n for _, n in plan) <= _plain_best_fit(counts, 1024)


def test_token_files_read_back_what_was_encoded(docs, texts, spark):
    from tokenizers import Tokenizer

    content = vocabulary("word_bpe_49k.json")
    files = token_files.write_token_files(docs, work_dir(spark, "tokens"), content)
    rows = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    plain, start = Tokenizer.from_str(content), 0
    for i in sorted(texts):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        start += len(ids)
    path = files.first().path
    file = token_files.TokenFile(path)
    assert file.read(0)[-1] == 1
    file.close()


def test_repeats_match_a_search_of_every_run(docs, texts):
    rows = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        runs = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for j, run in enumerate(runs):
            if run in seen:
                gone[j : j + 50] = True
        seen.update(runs)
        assert bytes(rows[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_near_duplicates(docs):
    rows = {r.doc_id: r for r in near_duplicates.duplicate_groups(docs, 3, 85).collect()}
    assert [rows[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 7]
    assert rows[4].n_shingles == 0 and rows[7].n_shingles == 1
    kept = near_duplicates.without_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_quality_keeps_prose(docs, spark):
    noise = spark.createDataFrame([(900, "The " * 200, "en", "s", "clashes")], SCHEMA)
    rows, name = quality.judged(docs.union(noise), pieces_model())
    found = {r.doc_id: r[name] for r in rows.collect()}
    assert not found[900].kept and not found[4].kept and found[4].n_words == 0
    assert found[25].kept and found[1].n_words == 80
    assert quality.repeated_words("a b c d a b c".split()) == 6


def test_quality_keeps_short_prose_with_personal_data(spark):
    # The numbers and keys below are made up for this test.
    secrets = ["+1 (555) 555-0100", "4000 0000 0000 0002", "+1 (555) 555-0199", "aB3dE5gH7jK9mN1pQ3sT5v"]
    rows = [(i, _prose(i, 300), "en", "s", "") for i in range(100)]
    rows += [(1000 + i, f"{_prose(500 + i, 55)} {secrets[i % 4]}", "en", "s", "") for i in range(40)]
    rows += [(2000, " ".join(str(i**5) for i in range(20, 120)), "en", "s", "")]
    found = {r.doc_id for r in quality.kept_documents(spark.createDataFrame(rows, SCHEMA), pieces_model()).collect()}
    assert {i for i, *_ in rows if 1000 <= i < 2000} <= found and 2000 not in found


def test_private_data_spans_and_masks(spark):
    # The contact data below is made up for this test.
    text = "Mail jo.doe@mail.example.com or call +1 (555) 555-0100 from 10.0.0.7, not 300.1.1.1 or 4.0."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows, name = private_data.with_spans(docs)
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r[name]] for r in rows.collect()}
    assert found == {1: [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.7"), ("phone", "+1 (555) 555-0100")], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in private_data.masked(docs).collect()}
    assert clean[1].startswith("Mail <EMAIL> or call <PHONE> from <IP>,") and clean[2] is None and clean[3] == ""
    assert private_data.base_spans("a" * 200_000) == []


def test_weak_personal_data_is_told_from_numbers_that_look_alike(spark):
    # The people, numbers and accounts below are made up for this test.
    real = [
        "Please call Frau Petra Klein, tel (030) 555 %04d, or write to petra (at) gmail (dot) com",
        "Contact Mr John Miller, phone (020) 7946 %04d, ssn 123-45-6789",
        "Konto DE89 3704 0044 0532 0130 00 of Monsieur Jean Petit, contact jean.petit%04d@example.org",
    ]
    other = ["See order 1111 111 1111 in section %d", "The invoice 000-00-0000 belongs to part %d", "license AB12 CDEF GHIJ KLMN of build %d"]
    rows = [(i, (real + other)[i % 6] % i) for i in range(600)] + [(600, None), (601, "")]
    found, name = private_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r[name]] for r in found.collect()}
    assert {k for k, _ in spans[0]} == {"national_phone", "spelt_email", "name"}
    assert ("identity", "123-45-6789") in spans[1] and ("name", "Mr John Miller") in spans[1]
    assert ("account", "DE89 3704 0044 0532 0130 00") in spans[2]
    assert not any(spans[i] for i in range(602) if i >= 600 or i % 6 >= 3)


def test_many_spans_in_one_text_take_time_in_proportion():
    # The contact data and credentials are made up for this test.
    text = "Mr John Smith 123-45-6789 a@b.com token=abcdefgh123 https://x.yz/abc " * 30_000
    assert len(private_data.candidates(text)) == 90_000
    assert len(credentials.parts(text)) == 60_000


def test_weak_credentials_need_a_complement(spark):
    # The credentials below are made up for this test.
    secret, host = "aB3dE5gH7jK9mN1pQ3sT5v", "db.example.com:5432"
    docs = spark.createDataFrame([(1, secret), (2, f"{secret} {host}"), (3, f"{secret}{' word' * 200} {host}"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in credentials.secret_spans(docs).collect()}
    assert found == {1: [], 2: ["random", "endpoint"], 3: [], 4: []}


def test_long_credentials_are_reported_whole(spark):
    # The credentials below are made up for this test.
    draw = random.Random(4)
    token = lambda size: "aB3" + "".join(draw.choice("ghjkmnpXYZ0123456789") for _ in range(size - 3))
    access, address = "AKIA" + "Q7" * 8, "postgres://db.example.com/main?options=" + "x" * 300
    texts = [f"{access} {token(300)}", f"{token(900)} {access}", f"{token(600)} {address}", token(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in credentials.secret_spans(docs).collect()}
    assert found == {0: [("access", 20), ("random", 300)], 1: [("random", 900), ("access", 20)], 2: [("random", 600), ("endpoint", len(address))], 3: []}


def test_nearest_vectors_match_a_full_search(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 12)).astype(np.float32)
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=10, shard_rows=800).collect()
    scores, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(scores, -np.inf)
    for q in range(0, 1500, 20):
        best = np.lexsort((np.arange(1500), -scores[q]))[:10]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best.tolist()))
    assert len(found) == 750 and hits >= 0.9 * 750


def test_nearest_vectors_are_found_across_tight_clusters(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16))
    vectors = (centres[draw.integers(0, 40, 4000)] + draw.normal(size=(4000, 16)) / 100).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, k=10).collect()}
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, 4000, 20) for i in np.argsort(-scores[q])[:10]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_raked_weights_meet_every_margin(spark):
    cells = spark.createDataFrame(
        [(s, l, t, n) for s, l, t, n in [("a", "en", "x", 900), ("a", "de", "y", 50), ("b", "en", "y", 60), ("b", "de", "x", 40), ("b", None, "x", 30), ("a", None, "y", 20)]],
        "source string, lang string, topic string, tokens long",
    )
    rows = mixing.raked(cells, evenness=0.5, rounds=30, within=0.001).withColumn("mass", F.col("tokens") * F.col("factor"))
    mass = {r.source: r.m for r in rows.groupBy("source").agg(F.sum("mass").alias("m")).collect()}
    assert mass["a"] / mass["b"] == pytest.approx((970 / 130) ** 0.5, rel=0.01)


def test_sampled_tokens_meet_the_targets(spark):
    sizes = {"en": 6000, "de": 1500, "es": 300}
    rows = [(l, _prose(i, 20)) for l, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, t, l, "web") for i, (l, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = {r.lang: r["count"] for r in mixing.sampled(docs, evenness=0.6).groupBy("lang").count().collect()}
    scale = sum(n**0.4 for n in sizes.values())
    for lang, n in sizes.items():
        assert found[lang] / sum(found.values()) == pytest.approx(n**0.4 / scale, rel=0.05)


def test_sampling_and_likelihood_take_odd_rows(docs):
    assert mixing.sampled(docs).columns == docs.columns
    weights = pseudo_likelihood.fit(docs)
    rows = {r.doc_id: r for r in pseudo_likelihood.scored(docs, weights).collect()}
    assert rows[4].log_likelihood == 0 and rows[4].mean_log_likelihood is None
    assert rows[1].log_likelihood == pytest.approx(rows[2].log_likelihood)


def test_likelihood_learns_what_follows():
    words = {b"red": 0, b"green": 1, b"blue": 2}
    vocabulary = pseudo_likelihood.Vocabulary(words, *pseudo_likelihood.tree([3000, 3000, 3000, 0]), np.zeros((256, 256)))
    row, near = pseudo_likelihood.windows([pseudo_likelihood.encoded("red green blue " * 3000, vocabulary)[0]], vocabulary)
    before, after = (pseudo_likelihood.Model(vocabulary, pseudo_likelihood.initial(vocabulary)) for _ in range(2))
    for _ in range(20):
        pseudo_likelihood.train(after, row, near)
    before, after = (pseudo_likelihood._forward(m, row, near)[0].mean() for m in (before, after))
    assert after > before / 4


def test_training_changes_only_weights_near_its_words():
    words = {str(i).encode(): i for i in range(5000)}
    vocabulary = pseudo_likelihood.Vocabulary(words, *pseudo_likelihood.tree([10] * 5001), np.zeros((256, 256)))
    before, after = (pseudo_likelihood.Model(vocabulary, pseudo_likelihood.initial(vocabulary)) for _ in range(2))
    pseudo_likelihood.train(after, *pseudo_likelihood.windows([np.full(50, 7, np.int32)], vocabulary))
    changed = sum(int((after.weights[name] != table).sum()) for name, table in before.weights.items())
    assert 0 < changed < 2500


def test_every_word_has_a_likelihood_of_its_own(spark):
    draw = random.Random(5)
    pairs = [(f"left{i}", f"right{i}") for i in range(1500)]
    lines = [" ".join(w for p in draw.sample(pairs, 200) for w in p) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(2)
    model = pseudo_likelihood.fit(docs, common=3)
    assert len(model.vocabulary.numbers) > 2500
    ways = {tuple(zip(n, t)) for n, t in zip(model.vocabulary.nodes.tolist(), model.vocabulary.turns.tolist())}
    assert len(ways) == len(model.vocabulary.numbers) + 1
    texts = [lines[0].replace(lines[0].split()[8], w) for w in (*[f"left{i}" for i in range(1500)], "unseen", "zebra")]
    scores = pseudo_likelihood.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert len({r.log_likelihood for r in scores}) > 1450


def test_near_duplicates_are_removed_by_row(spark):
    """Unique texts stay though they share a ``doc_id`` with a copy; repeated rows are left once."""
    base, other, third = _prose(1), _prose(2), _prose(3)
    rows = [(1, base), (2, base), (2, other), (3, third), (3, third), (None, base), (None, None), (4, None), (5, "")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text for r in kept]
    assert sorted(t for t in texts if t) == sorted([base, other, third])
    assert len(texts) == 6
