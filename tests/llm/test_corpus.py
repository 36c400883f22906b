"""Corpus operators against plain restatements of their rules, on small rows made up here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shipyard.llm import context_tree, decontamination, embeddings, language, mixing, quality, repeats, sharding, simhash, token_counts
from shipyard.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string"


def _prose(rng, n, stock=400):
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(1 + w % 4)) for w in (rng.randrange(stock) for _ in range(n)))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty and blank texts, repeated rows and ids, copies, one very long text."""
    rng = random.Random(5)
    texts = [_prose(rng, 120) for _ in range(40)]
    shared = _prose(rng, 70)
    out = [(i, t, "aa" if i % 2 else "bb", f"s{i % 4}") for i, t in enumerate(texts)]
    out += [(100 + i, f"{_prose(rng, 20)} {shared} {_prose(rng, 15)}", "aa", "s0") for i in range(6)]
    out += [(200, texts[0], "aa", "s1"), (201, texts[0] + " more", "aa", None), (202, None, None, None), (203, "", "aa", "s1"), (204, " \t\n", None, "s2")]
    out += [(None, texts[1], "aa", "s0"), (5, texts[5], "aa", "s1"), (5, texts[6], "aa", "s1"), (205, " é ß 123", "bb", "s3")]
    return out + [(206, _prose(rng, 30_000), "aa", "s0")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("n", [1, 2, 3, 10, 257])
def test_permutation_is_a_bijection_with_an_inverse(spark, n):
    moved = spark.range(n).select("id", sharding.permuted(spark, F.col("id"), n, 3).alias("p"))
    both = moved.select("id", "p", sharding.permuted(spark, F.col("p"), n, 3, inverse=True).alias("back")).collect()
    assert sorted(r.p for r in both) == list(range(n)) and all(r.back == r.id for r in both)


def test_shards_are_even_gapless_and_independent_of_storage(spark, docs):
    order = [F.col("doc_id"), F.xxhash64("text")]
    placed = [sharding.with_shards(d.withColumn("slot", F.lit("clash")), 7, order) for d in (docs, docs.repartition(5))]
    got = [Counter((r.doc_id, r.text, r.shard, r.slot) for r in p.collect()) for p in placed]
    assert got[0] == got[1]
    slots = {}
    for (_, _, shard, slot), n in got[0].items():
        slots.setdefault(shard, []).extend([slot] * n)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.with_shards(_empty(spark), 7, order).count() == 0


def test_mix_meets_targets(spark, docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("h"))
    got = mixing.mixed_words(sized, [F.col("doc_id"), F.col("h")]).collect()
    assert len(got) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in got)
    total, sizes = sum(r.size for r in got), Counter()
    for r in got:
        sizes[r.source] += r.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, free = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set(names)
    while free:  # share by weight, stop sources at three times their size, share the rest again
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        target.update({s: 3 * sizes[s] for s in over} if over else share)
        free = free - set(over) if over else set()
    for s in names:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and sum(r.taken for r in own) == pytest.approx(target[s], rel=0.02, abs=6)
    assert mixing.mixed_words(sized.limit(0), [F.col("doc_id")]).count() == 0


def test_small_sources_of_a_large_mix_meet_their_targets(spark):
    sizes = [(i, f"s{i:02}", 20) for i in range(90)] + [(1000 + i, "t", 300_000) for i in range(40)]
    got = mixing.mixed_words(spark.createDataFrame(sizes, "doc_id long, source string, size long"), [F.col("doc_id")]).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    # The large source takes whole blocks, so it may miss its target by a few of them.
    assert len(target) == 91 and all(abs(taken[s] - target[s]) <= max(1, 0.0005 * target[s]) for s in target)


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_covering_masks_cover():
    masks, rng = simhash.covering_masks(4), random.Random(1)
    assert all(any(not any(m >> i & 1 for i in rng_) for m in masks) for rng_ in (rng.sample(range(64), 4) for _ in range(3000)))


def test_simhash_groups_equal_brute_force(spark, docs, rows):
    got = simhash.near_duplicate_components(docs).collect()
    prints = [(i, _fingerprint(t)) for i, t, *_ in rows]
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in got) == Counter(prints)
    group = {f: {f} for _, f in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    least = {f: min(i for i, g in prints if i is not None and g in group[f]) for f in group}
    assert all(r.component_id == least[r.fingerprint % (1 << 64)] for r in got)
    assert simhash.near_duplicate_components(_empty(spark)).count() == 0


def test_a_crowded_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    prints = [1 << i for i in range(60)] + [0]  # all within two bits of each other
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = components(links)
    assert found.count() == 61 and found.select("component").distinct().count() == 1


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i + 1, i) for i in range(30)] + [(100, x) for x in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("least, frequent", [(50, repeats.FREQUENT), (12, repeats.FREQUENT), (12, 200)])
def test_repeats_equal_brute_force(spark, docs, rows, monkeypatch, least, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    words = [WORD.findall(t or "") for _, t, *_ in rows]
    first = {}
    for (i, *_), w in zip(rows, words):
        for k in range(len(w) - least + 1 if i is not None else 0):
            key = tuple(w[k : k + least])
            first[key] = min(i, first.get(key, i))
    expected = []
    for (i, *_), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - least + 1 if i is not None else 0):
            if first[tuple(w[k : k + least])] < i:
                gone.update(range(k, k + least))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = repeats.without_repeats(docs, least).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == Counter(expected)
    assert repeats.without_repeats(_empty(spark), least).count() == 0


def test_reworded_questions_are_found_if_their_slots_agree(spark):
    # Made-up questions.
    item = "a farmer named Maria sells 12 apples for 5 dollars and then Maria buys 12 pears at the market for her family"
    same = item.replace("Maria", "Joan").replace("12", "30").replace("dollars", "euros")
    mixed = item.replace("Maria sells 12", "Joan sells 31").replace("then Maria buys 12", "then Ruth buys 44")
    texts = [(1, f"intro words here. {item} and more"), (2, f"some text before {same} after"), (3, f"some text before {mixed}"), (4, "nothing of the kind"), (5, None), (6, "")]
    docs, questions = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(9, item), (10, item), (11, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.reparameterised) for r in decontamination.contaminated(docs, questions).collect()}
    assert got == {1: (9, False), 2: (9, True)}
    assert decontamination.contaminated(docs, questions.limit(0)).count() == 0


def test_short_questions_are_found_inside_longer_documents(spark):
    # Made-up questions.
    questions = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who is Tom Sawyer?")], "item_id long, text string")
    texts = [(1, "some words before: What is the capital of France? and many words after it"), (2, "we asked What is the capital of France and left it there"),
             (3, "the capital of France is what many people ask about"), (4, "then they said who is Tom Sawyer and nobody knew"), (5, "then they said who is Ann Miller and nobody knew"),
             (6, "What is the capital of Spain?")]
    got = {(r.doc_id, r.item_id, r.covered, r.reparameterised) for r in decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), questions).collect()}
    assert got == {(1, 1, 1.0, False), (2, 1, 1.0, False), (4, 2, 1.0, False), (6, 1, 1.0, True)}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] + 0.05 * rng.normal(size=(10, 16)), base[:3], base[:2] * 4, np.full((1, 16), 0.0)])
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [1.0, 2.0]), (904, [])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x[:-1] / np.linalg.norm(x[:-1], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(unit))] == (near.sum(1) - 1).tolist()
    assert all(got[i].component_id == np.flatnonzero(near[i]).min() for i in range(len(unit)))
    assert all(got[i].n_links == 0 and got[i].kept for i in (len(unit), 900, 901, 902, 903, 904))


def test_byte_model_is_a_distribution_and_counts_are_exact(spark, docs, rows):
    tree = context_tree.fit_context_tree(docs)
    runs = np.array([0x626162FFFF << 8 | b for b in range(256)], np.uint64)
    assert (10 ** tree.log10(runs)).sum() == pytest.approx(1, abs=1e-5)
    got = context_tree.scored_texts(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = [[*WORD.findall((t or "").lower()), "\n"] for _, t, *_ in rows]
    counts = Counter(w for (i, *_), ws in zip(rows, tokens) if i is not None and i % 3 for w in ws)
    scale = np.log10(counts.total() + len(counts) + 1)
    expected = sorted((len(w), sum(counts[x] > 0 for x in w), round(sum(np.log10(counts[x] + 1) - scale for x in w), 3)) for w in tokens)
    assert [x[:2] for x in expected] == [x[:2] for x in sorted((r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got)]
    assert all(r.score < 0 and r.train_tokens == counts.total() for r in got)
    assert context_tree.scored_texts(_empty(spark), F.lit(True)).count() == 0


def test_rare_words_are_joined(spark, docs, monkeypatch):
    whole = context_tree.scored_texts(docs, F.lit(True)).collect()
    monkeypatch.setattr(context_tree, "WORD_CAPACITY", 50)
    key = lambda r: (r.n_tokens, r.n_known, round(r.base_score, 6))
    assert sorted(map(key, whole)) == sorted(map(key, context_tree.scored_texts(docs, F.lit(True)).collect()))


def test_rare_byte_runs_score_the_same(spark, docs, monkeypatch):
    learned = F.col("doc_id") % 3 != 0
    whole = context_tree.scored_texts(docs, learned).collect()
    monkeypatch.setattr(context_tree, "CAPACITY", 100)
    key = lambda r: (r.n_tokens, round(r.base_score, 6), round(r.score, 3))
    assert sorted(map(key, whole)) == sorted(map(key, context_tree.scored_texts(docs, learned).collect()))


def test_contexts_stay_whole_across_batches(monkeypatch):
    monkeypatch.setattr(context_tree, "_RUNS", 7)
    context = sorted(random.Random(4).choices(range(12), k=100)) + [12] * 40
    batches = pa.table({"context": context, "value": range(140)}).to_batches(max_chunksize=3)
    got = [t.to_pydict() for t in context_tree._whole_contexts(iter(batches))]
    assert [v for t in got for v in t["value"]] == list(range(140)) and len(got) > 5
    assert sum(len(set(t["context"])) for t in got) == len(set(context))


def test_the_most_frequent_rows_stay_when_many_are_frequent(spark):
    counts = spark.range(1, 201).select("id", (F.col("id") * 10 + 5000).alias("n"))
    assert {r.id for r in context_tree._most_frequent(counts, 50).collect()} == set(range(151, 201))


def test_segmentations_are_summed(spark, docs):
    model = language.LanguageModel(docs, language.read_vocabulary())
    import sentencepiece

    cutter = sentencepiece.SentencePieceProcessor(model_proto=language.read_vocabulary())
    row = {cutter.id_to_piece(i): i for i in range(cutter.get_piece_size()) if not (cutter.is_byte(i) or cutter.is_control(i) or cutter.is_unknown(i))}

    def total(word, begin=0):
        if begin == len(word):
            return np.ones(len(model.languages))
        out = language.LOOSE * total(word, begin + 1)
        for end in range(begin + 1, len(word) + 1):
            piece = ("▁" if begin == 0 else "") + word[begin:end]
            if piece in row:
                out = out + model.table[row[piece]] * total(word, end)
        return out

    words = language.Words.of(pa.array(["hello banana"]))
    got = model.word_scores(language.RunHasher(language.BYTE[words.data]), words.starts, words.ends, np.array([True, True]))
    assert np.allclose(got, np.log([total("hello"), total("banana")]))


def test_language_of_odd_rows(spark, docs):
    model = language.LanguageModel(docs, language.read_vocabulary())
    got = {r.doc_id: r for r in language.with_language(docs.withColumn("score", F.lit("clash")), model).collect()}
    assert {i for i, r in got.items() if r.lang_pred == language.UNKNOWN} == {202, 203, 204} and got[1].source == "s1"
    nothing = language.LanguageModel(_empty(spark), language.read_vocabulary())
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {language.UNKNOWN}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(3)
    junk = lambda: " | ".join(w.upper() + "!!" for w in _prose(rng, 80).split())
    texts = [(i, _prose(rng, 100) if i % 2 else junk()) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.with_quality(docs, quality.QualityModel(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 95
    untaught = quality.QualityModel(docs, labels.limit(0))
    assert {r.score for r in quality.with_quality(docs, untaught).collect()} == {0.5}


def test_rollup_counts_every_batch_once(spark, docs, tmp_path):
    ranks, table = token_counts.read_ranks(), str(tmp_path / "rollup")
    rows = token_counts.counted(docs, ranks).cache()
    token_counts.commit_changes(rows, table, "first")
    token_counts.commit_changes(rows, table, "first")  # a retry
    old = rows.where("doc_id in (1, 2)")
    token_counts.commit_changes(token_counts.revised(old, old.withColumn("tokens", F.col("tokens") + 5)), table, "second")
    token_counts.commit_changes(token_counts.negated(rows.where("doc_id = 3")), table, "third")
    got = token_counts.totals(spark, table).agg(F.sum("documents"), F.sum("tokens")).first()
    three = rows.where("doc_id = 3").first().tokens
    assert tuple(got) == (docs.count() - 1, rows.agg(F.sum("tokens")).first()[0] + 10 - three)


def test_pipeline_stages_keep_their_columns(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, "one question that no document of this corpus holds at all today")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    full = docs.withColumn("n_chars", F.length("text").cast("long"))
    full.write.parquet(str(tmp_path / "documents.parquet"))
    now = full
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.staged(stage(spark, now, str(tmp_path)), "stage")
        assert now.columns == full.columns and now.count() > 0, name
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert placed.count() == placed.select("shard", "slot").distinct().count() == now.count()
