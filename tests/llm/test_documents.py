"""The document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (
    language,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    token_store,
    tokens,
)
from tidewater.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, start int"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base, shared = _words(rng, 80), _words(rng, 15)
    edited = base.split()
    edited[40] = "changed"
    texts = [base, base, " ".join(edited), f"{_words(rng, 30)} {shared}", "",
             f"{shared}\n{_words(rng, 40)}", None, "one two", "ONE  two", "&&& ### 12", "ß ĳ",
             _words(rng, 3000), "ab " * 100, f"  {shared}  ",
             # Made up: texts that hold the tokenizer's end mark.
             "end <|endoftext|> start", "<|endoftext|>  two  spaces"]
    return [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", i)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _encoded(tokenizer: str, texts: list[str | None], end: int) -> list[list[int]]:
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(tokenizer)
    return [tool.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_repeats_equal_brute_force(docs, empty, rows):
    seen: dict[bytes, int] = {}
    expected = {}
    for key, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            if seen.setdefault(data[i:i + repeats.LENGTH], key) < key:
                gone[i:i + repeats.LENGTH] = b"\1" * repeats.LENGTH
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(
            b"\0").count(b""), hashlib.sha256(kept).hexdigest())
    found = {r[0]: tuple(r[1:5]) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_interval_tree_lists_all_occurrences():
    text = "banana$"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in
                    zip(order, order[1:])]
    found = {(text[order[a]:][:n], b - a + 1) for n, a, b in repeats.intervals(common, 1)}
    assert found == {("a", 3), ("ana", 2), ("na", 2)}


def test_near_duplicates_equal_brute_force(docs, empty, rows):
    sets = {}
    for key, text, *_ in rows:
        w = (text or "").lower().split()
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert found[2][1] == 0 and found[8][1] == 7
    assert near_duplicates.link_near_duplicates(empty).count() == 0


def test_packed_pieces_hold_every_token_once(docs, empty, rows, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, window=64).toPandas()
    for (key, text, *_), ids in zip(rows, _encoded(tokenizer, [r[1] for r in rows], 0)):
        own = pieces[pieces.doc_id == key].sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        for p in own.itertuples():
            piece = np.array(ids[p.start:p.start + p.length], "<u4")
            assert zlib.crc32(piece.tobytes()) == p.ids_crc32
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= 64
        assert (window.offset == window.length.cumsum() - window.length).all()
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_token_files_give_back_what_was_written(spark, docs, rows, tokenizer):
    path = scratch_path(spark, "test-tokens")
    path = path if ":" in path else f"file://{path}"
    found = token_store.store_documents(docs, path, tokenizer).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(found, _encoded(tokenizer, [r[1] for r in rows], 2), strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-2**60, 2**60, 5000)
    slots = token_store.PerfectHash.build(keys).slots(keys)
    assert sorted(slots - slots.min()) == list(range(5000)) and slots.min() >= 0


def test_shards_move_only_into_the_new_one(docs, empty):
    keys = np.arange(20_000, dtype=np.int64) * 7919
    old, new = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(new[old != new]) == {40} and abs((new == 40).mean() - 1 / 41) < 0.01
    placed = sharding.shard_documents(docs, 3).toPandas()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(empty).count() == 0


def test_mix_meets_targets(spark, empty):
    rng = random.Random(3)
    data = [(i, _words(rng, rng.randint(1, 30)), "", [None, "a", "b", "c"][i % 4], 0)
            for i in range(800)] + [(9000, None, "", "a", 0), (9001, "", "", "d", 0)]
    mixed = mixing.mix_sources(spark.createDataFrame(data, SCHEMA)).toPandas()
    assert len(mixed) == len(data) and mixed.copies.max() <= 3
    for _, own in mixed.groupby("source", dropna=False):
        taken = (own.copies * own["size"]).sum()
        assert abs(taken - own.target.iloc[0]) <= 30
    assert abs(mixed.groupby("source", dropna=False).target.first().sum() - mixed["size"].sum()) < 1
    assert mixing.mix_sources(empty).count() == 0


def test_languages_of_unseen_text(spark):
    rng = random.Random(9)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["eau", "que", "les"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))

    known = spark.createDataFrame([(i, text(k), k) for i in range(40) for k in parts],
                                  "doc_id long, text string, lang string")
    asked = [(0, text("aa"), "x"), (1, text("bb"), "x"), (2, None, "x"), (3, "12 !?", "x")]
    found = language.identify_languages(
        spark.createDataFrame(asked, "doc_id long, text string, lang_pred string"),
        language.learn_samples(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_a_filter_on_the_language_does_not_identify_texts_again(spark):
    docs = spark.createDataFrame([(0, "abc abc"), (1, "123")], "doc_id long, text string")
    found = language.identify_languages(docs, {"aa": "abc " * 20}).where("lang_pred <> 'und'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.lang_pred) for r in found.collect()] == [(0, "aa")]


def test_languages_with_many_letters():
    rng = random.Random(3)
    first = {"aa": 0x61, "ko": 0xAC00, "zh": 0x4E00}

    def text(lang: str, n: int) -> str:
        return "".join(chr(first[lang] + rng.randrange(20 if lang == "aa" else 900))
                       for _ in range(n))

    parser = language.CrossParser({k: text(k, 6000) for k in first})
    asked = [k for k in first for _ in range(20)]
    names, scores = parser.identify([text(k, 5) for k in asked])
    assert names == asked
    assert (scores > 0).all()


def test_quality_counts_and_rules(spark, docs, empty, rows):
    found = {r.doc_id: r for r in quality.text_statistics(docs).collect()}
    for key, text, *_ in rows:
        w = (text or "").split()
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)} \
            if len(w) < 500 else None
        assert found[key].n_words == len(w) and found[key].word_chars == sum(map(len, w))
        assert again is None or found[key].n_repeat_words == len(again)
    rng = random.Random(2)
    data = [(i, _words(rng, 60) + (" ###" * 20 if i % 3 == 0 else ""), "", "", 0)
            for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)],
                                   "doc_id long, quality int")
    judged = quality.judge_quality(spark.createDataFrame(data, SCHEMA), labels).collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in judged)
    assert quality.judge_quality(empty, labels).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Menu</a></nav><article><h1>A "
            "&amp; B</h1><p>First  long\nline of the story, told <b>well</b>.<p>Second line of the "
            "story.</article><script>x()</script><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = main_text.extract_main_text(pages).orderBy("page_id").collect()
    assert [r.text for r in found] == [
        "A & B First long line of the story, told well. Second line of the story.", "", ""]
    assert found[0].n_chars == len(found[0].text)


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16)) * 3
    data = centres[rng.integers(0, 20, 6000)] + rng.standard_normal((6000, 16))
    odd = [(7001, None), (7002, [0.0] * 16), (7003, [float("nan")] * 16), (7004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd,
                                  "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -1
        hits += len({*np.argsort(-near)[:5]} & {*own.vec_id})
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
    assert hits / len(found) >= 0.9 and len(found) == 600


def test_pipeline_tells_rows_with_equal_or_no_ids_apart(spark):
    rng = random.Random(8)
    whole, passage, *own = (_words(rng, n) for n in (60, 20, 40, 40, 40, 40, 40))
    rows = [(1, whole), (2, whole), (2, own[0]), (3, f"{passage} {own[1]}"),
            (4, f"{own[2]} {passage}"), (4, own[3]), (None, f"{own[4]} {passage}")]
    docs = spark.createDataFrame([(*r, "xx", "s") for r in rows],
                                 "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_duplicates,
                  corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, "")
    found = {(r.doc_id, r.text.strip()) for r in docs.collect()}
    assert found == {(1, whole), (2, own[0]), (3, f"{passage} {own[1]}"), (4, own[2]),
                     (4, own[3]), (None, own[4])}
    assert corpus_pipeline.mix_to_weights(spark, docs, "").count() >= len(found)


def test_pipeline_keeps_unlabelled_documents(spark):
    rows = [(1, "some words"), (2, None), (3, "12 !?"), (4, "слова")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (4, None)}


@pytest.mark.parametrize(("html", "text"), [
    # Made-up pages of kinds that the model has not learned from.
    ("<nav><a href=/>Home</a></nav><article><h1>Flood</h1><p>{0}<p>{0}<ul>{1}</ul></article>"
     "<footer>Imprint</footer>", "Flood {0} {0} {2}"),
    ("<p>{0}</p>", "{0}"), ("{0}", "{0}"), ("Hello  there", "Hello there"),
    ("<nav><a href=/>Home</a></nav><article><h1>Sum</h1><![foo[x]]><p>{0}<p>So <math><mi>x</mi>"
     "<mo>=</mo><mn>2</mn></math> it is.</article><![endif]", "Sum {0} So x = 2 it is."),
    ("<div id=nav><a href=/>Home</a></div><h1>Flood</h1><p>{0}</p><p>{0}</p><p>The end.</p>"
     "<div class=footer>Imprint</div>", "Flood {0} {0} The end."),
])
def test_main_text_of_other_pages(html, text):
    rain = " ".join(["Rain fell on the hills until the river rose above the old bridge."] * 5)
    names = [f"Report {i} of the water board" for i in range(12)]
    links = "".join(f"<li><a href=/{i}>{name}</a></li>" for i, name in enumerate(names))
    model = main_text.PageModel(main_text.PAGES)
    assert model.extract(html.format(rain, links)) == text.format(rain, links, " ".join(names))


def test_targets_equal_repeated_capping(spark):
    rng = random.Random(12)
    for _ in range(12):
        sizes = {f"s{i}": rng.choice([0, 20, 50, 100, 100, 100, 1000]) for i in
                 range(rng.randint(1, 9))}
        weight = {k: (5, 2, 1)[i % 3] for i, k in enumerate(sorted(sizes))}
        target, total = {}, sum(sizes.values())
        while True:
            left = {k: w for k, w in weight.items() if k not in target}
            share = (total - sum(target.values())) / max(1, sum(left.values()))
            over = {k: 3 * sizes[k] for k, w in left.items() if share * w > 3 * sizes[k]}
            if not over:
                break
            target |= over
        target |= {k: share * w for k, w in left.items()}
        found = mixing.source_targets(spark.createDataFrame([*sizes.items()],
                                                            "source string, source_size long"))
        assert {r.source: r.target for r in found.collect()} == pytest.approx(target)


def test_a_language_with_hardly_any_text_changes_nothing():
    rng = random.Random(9)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["eau", "que", "les"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))

    samples = {k: text(k, 900) for k in parts}
    asked = [(k, text(k, 20)) for k in parts for _ in range(50)]
    for tiny in ("", "x", "the inge", "12"):
        names, _ = language.CrossParser(samples | {"zz": tiny}).identify([t for _, t in asked])
        assert names == [k for k, _ in asked]


def test_windows_have_no_padding_in_any_number_of_tasks(spark, tokenizer):
    rng = random.Random(7)
    rows = [(i, _words(rng, rng.randint(0, 400)), "", "", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(97)
    pieces = packing.pack_documents(docs, tokenizer, window=256).toPandas()
    for _, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert (own.start == own.length.cumsum() - own.length).all()
        assert own.length.sum() == own.doc_tokens.iloc[0]
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() == 256 and all(n & (n - 1) == 0 for n in filled)


def test_many_open_windows_are_filled_up():
    windows = packing.Windows(1024)
    for i in range(2 * packing.MOST_OPEN):
        windows.place(packing.Piece(i, 0, np.full(600, i, "<u4"), 600))
    windows.fill_up()
    rows = windows.take().to_pandas()
    assert rows.length.sum() == 600 * 2 * packing.MOST_OPEN
    assert all(n & (n - 1) == 0 for n in rows.groupby("sequence_id").length.sum())


def test_a_large_group_just_under_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    rng = random.Random(21)
    base = [_words(rng, 1) + str(i) for i in range(200)]
    texts = []
    for i in range(260):
        own = list(base)
        # Up to three words, far apart, are exchanged in each text.
        for place in rng.sample(range(5, 195, 10), 3 if i % 4 else 5):
            own[place] = f"w{i}x{place}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], SCHEMA)
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    group = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.link_near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert 5 < len({*group}) < 250


@pytest.mark.parametrize("step", [near_duplicates._sign, near_duplicates._list_sets])
def test_shingling_a_batch_takes_little_memory(step):
    texts = [" ".join(f"w{i * j % 9973}" for j in range(200)).encode() for i in range(1, 4001)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in step(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


def test_common_shingles_of_all_pairs():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(400, rng.integers(1, 150), replace=False)) for _ in range(120)]
    both = near_duplicates._common(np.repeat(np.arange(120), [*map(len, sets)]),
                                   np.concatenate(sets), 120)
    for a in range(120):
        for b in range(a):
            assert both[a, b] == both[b, a] == len({*sets[a]} & {*sets[b]})


@pytest.mark.parametrize("count", [0, 60])
def test_every_stage_takes_tables_with_clashing_columns(spark, count):
    rng = random.Random(count)
    clashing = ["row_number", "copies", "_kept", "doc", "kept", "lang_pred", "score", "valid",
                "component_id", "part", "_mid", "_offset"]
    rows = [(i, _words(rng, 30), "xx", "s", 0, *range(len(clashing))) for i in range(count)]
    docs = spark.createDataFrame(rows, ", ".join([SCHEMA, *(f"{c} int" for c in clashing)]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = scratch_path(spark, "test-stage")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() == count, name
        assert docs.columns[:5 + len(clashing)] == [*SCHEMA.split()[:1], "text", "lang", "source",
                                                    "start", *clashing]
        assert all(r[5:5 + len(clashing)] == tuple(range(len(clashing))) for r in docs.collect())
    assert corpus_pipeline.pack_windows(spark, docs, "").select("doc_id").distinct().count() == count


@pytest.mark.skipif(not os.path.exists("/proc/self/smaps_rollup"), reason="reads Linux's own count")
def test_token_coder_gives_freed_memory_back():
    def held() -> float:
        with open("/proc/self/smaps_rollup") as f:
            return next(int(x.split()[1]) for x in f if x.startswith("Pss_Anon:")) / 1024

    coder = tokens.WordCoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = pa.array([_words(rng, 1000) for _ in range(1500)])
    before = held()
    coder.encode(texts)
    assert held() - before < 60
