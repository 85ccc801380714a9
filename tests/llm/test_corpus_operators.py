"""The corpus operators on small tables with odd rows, against brute-force versions. All texts are made up."""

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import measures, word_codes
from panelkit.llm.jobs import repeated_passage_removal
from panelkit.llm.mixing import draw_shard, mix_sources, mixed_documents, share_targets
from panelkit.llm.near_duplicates import near_duplicates, word_grams
from panelkit.llm.neighbours import Cells, ProjectedIndex, nearest_neighbours, project, unit_rows
from panelkit.llm.packing import Limits, pack_documents
from panelkit.llm.page_layouts import labelled_pages
from panelkit.llm.page_text import default_model, extract_pages, is_content
from panelkit.llm.page_tree import PageTree, clues
from panelkit.llm.perspectives import rotate_perspectives
from panelkit.llm.quality_model import quality_score, train_quality_model
from panelkit.llm.quality_rules import apply_quality_rules
from panelkit.llm.token_files import read_tokens, write_tokens
from panelkit.llm.tokens import WordTokenizer, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def prose(rng, words):
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, near copies, shared passages and odd texts; n_words clashes with a result column."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(60)]
    shared = prose(rng, 120)
    texts += [texts[0], texts[0], texts[1] + " tail", texts[2].replace(" ", "\n", 3), prose(rng, 30) + shared, shared + prose(rng, 9)]
    texts += [None, "", " \n\t ", "one", "a a a a a a a a a", "é" * 500, prose(rng, 80) + " ***" * 60, "😀 " * 40, prose(rng, 20_000)]
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3 if i > 20 else 0], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_counts_match_a_plain_count():
    text = "a b c\na b c\n\nx# $y\na b c"
    assert measures.count_text(text) == (11, 13, 2, 2, 9)
    assert measures.count_text(None) == measures.count_text("") == (0, 0, 0, 0, 0)


def test_quality_rules(docs, empty):
    out = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert len(out) == docs.count() and not out[72].kept and not out[72].base_failed  # the one full of symbols
    assert all(out[i].kept for i in range(60)) and out[66].base_failed and out[66].n_words == 0
    assert apply_quality_rules(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    assert share_targets([10, 100, 100], [1, 1, 1], 210, 3) == [30, 90, 90]
    sizes, spans = mix_sources(docs, block_words=64, shard_blocks=8)
    taken = {r.doc_id: r.n for r in spans.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    groups = {}
    for r in sizes.collect():
        assert taken.get(r.doc_id, 0) <= 3 * r.size
        groups.setdefault(r.source, [r.target, 0])[1] += taken.get(r.doc_id, 0)
    assert all(round(target) == got for target, got in groups.values())
    rows = mixed_documents(docs, spans)
    assert sum(len(r.text.encode().split()) for r in rows.collect()) == sum(taken.values()) and rows.columns == docs.columns
    assert [x.count() for x in mix_sources(empty)] == [0, 0]


@pytest.mark.parametrize("scale", [1, 1_000_000])
def test_shards_are_drawn_at_random_at_every_size(scale):
    """The counts of a shard spread like those of slots dealt at random, and all shards take all slots."""
    slots, shards, places = np.array([60_000, 30_000, 10_000, 2_400]) * scale, 25 * scale, 4096
    counts = np.array([draw_shard(shards // 2, shards, places, slots, seed)[1] for seed in range(400)])
    share = slots / slots.sum()
    assert (counts.sum(axis=1) == places).all() and np.allclose(counts.mean(axis=0), places * share, rtol=0.05)
    assert np.allclose(counts.std(axis=0), np.sqrt(places * share * (1 - share)), rtol=0.15)
    if scale == 1:
        drawn = [draw_shard(i, shards, places, slots, 3) for i in range(shards)]
        assert (sum(own for _, own in drawn) == slots).all() and (drawn[7][0] == sum(own for _, own in drawn[:7])).all()


def test_word_codes_round_trip():
    rng = np.random.default_rng(2)
    for size in (0, 1, 1023, 1025, 5000):
        for most in (1, 2, 50_000, 2**32, 2**63):
            values = (rng.random(size) ** 3 * most).astype(np.uint64)
            assert (word_codes.decode(*word_codes.encode(values), size) == values).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(name):
    tokenizer, rng = WordTokenizer(tokenizer_file(name)), random.Random(1)
    parts = [" ", "  ", "\n", "a", "é", "'s", "1", "ǅ", "́", "\x1c", " ", "\t", "😀", "Σ", ".", "<|endoftext|>", "ß", "A", "***", "_"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert tokenizer.encode(text) == tokenizer.encode_whole(text)


def test_token_files_read_back(spark, docs, empty, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    write_tokens(docs, str(tmp_path / "t"), path, partition_rows=20, record_ids=500)
    tokenizer, start = WordTokenizer(path), 0
    for r in sorted(read_tokens(spark, str(tmp_path / "t")).collect()):
        want = np.frombuffer(tokenizer.encode_whole(texts_of_row(docs)[r.doc_id]), "<u4").tolist() + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want)
        start += len(want)
    write_tokens(empty, str(tmp_path / "e"), path)
    assert read_tokens(spark, str(tmp_path / "e")).count() == 0


CACHE = {}


def texts_of_row(docs):
    return CACHE.setdefault(id(docs), texts_of(docs))


def test_packing_places_every_token_once(docs, empty):
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), pool=16).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(pieces) == docs.count()
    for parts in [*pieces.values(), *sequences.values()]:
        at = 0
        for part in sorted(parts):
            assert part[0] == at
            at += part[1]
        assert len(parts[0]) == 2 or at == parts[0][2]
    assert all(sum(n for _, n in s) <= 4096 and len(s) <= 512 for s in sequences.values())
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packing_counts_only_tokens_that_bear_loss(spark):
    """Made-up prompts and answers: the prompts bear no loss, so sequences fill up although loss is scarce."""
    rng, rows = random.Random(9), []
    for i in range(80):
        turns = [prose(rng, rng.choice([3, 40, 400])) + "\n" if k % 2 == 0 else prose(rng, rng.randint(1, 60)) + "\n" for k in range(4)]
        edges = np.cumsum([0, *map(len, turns)]).tolist()
        rows.append((i, "".join(turns), [(edges[3], edges[4]), (edges[1], edges[2]), (edges[1] + 1, edges[2])]))
    rows += [(80, prose(rng, 300), None), (81, prose(rng, 300), []), (82, None, []), (83, "", None)]
    chats = spark.createDataFrame(rows, "doc_id long, text string, trained array<struct<begin: long, end: long>>").coalesce(1)
    path, limits = tokenizer_file("word_bpe_49k.json"), Limits(tokens=512, loss_tokens=200)
    tokenizer, bears = WordTokenizer(path), {}
    for i, text, ranges in rows:
        ends = [e for _, e in tokenizer.tokenizer.encode(text or "", add_special_tokens=False).offsets]
        mask = [ranges is None or any(a < e <= b for a, b in ranges) for e in ends]
        bears[i] = np.array(mask + (mask[-1:] or [ranges is None]))
    sequences, seen = {}, {i: np.zeros(len(mask), int) for i, mask in bears.items()}
    for r in pack_documents(chats, path, limits=limits, pool=32, loss="trained").collect():
        seen[r.doc_id][r.start : r.start + r.length] += 1
        tokens, loss = sequences.get(r.sequence_id, (0, 0))
        sequences[r.sequence_id] = tokens + r.length, loss + int(bears[r.doc_id][r.start : r.start + r.length].sum())
    assert all((times == 1).all() for times in seen.values())
    assert all(tokens <= 512 and loss <= 200 for tokens, loss in sequences.values())
    full = sum(tokens == 512 or loss == 200 for tokens, loss in sequences.values())
    assert full >= len(sequences) - 10 and sum(tokens == 512 for tokens, _ in sequences.values()) > len(sequences) / 2


def test_very_short_texts_fill_their_sequences(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else "a b") for i in range(30_000)], "doc_id long, text string").coalesce(1)
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), limits=Limits(segments=4096), with_ids=False)
    lengths = sorted(r.n for r in rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect())
    assert sum(lengths) == 60_000 and sum(4096 - n for n in lengths if n & (n - 1)) == 0


def test_piece_checksums_cover_the_ids(docs):
    for r in pack_documents(docs.where("doc_id < 20"), tokenizer_file("word_bpe_49k.json")).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {i: frozenset(word_grams(t, 5).tolist()) for i, t in texts_of(docs).items()}
    out = {r.doc_id: r for r in near_duplicates(docs).collect()}
    own = {i: s for i, s in sets.items() if s and out[i].copy_of == i}
    links = [(a, b) for a, b in combinations(own, 2) if len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b])]
    assert len(out) == len(sets) and links
    for i in own:
        assert out[i].n_links == sum(i in pair for pair in links)
    assert all(out[a].class_id == out[b].class_id for a, b in links)
    assert {out[i].class_id for i in (0, 60, 61)} == {0} and out[66].class_id == 66
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_of_families_in_blocks(docs):
    whole = sorted(near_duplicates(docs).collect())
    assert sorted(near_duplicates(docs, family_grams=50, bucket_rows=1).collect()) == whole


def test_removing_passages_shuffles_the_texts_once(spark, docs, scratch, capsys):
    nulls = spark.createDataFrame([(64, None), (None, "x" * 500)], "doc_id long, text string")  # 64 also has a text
    docs.select("doc_id", "text").union(nulls).write.parquet(f"{scratch}/documents.parquet")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        out = repeated_passage_removal(spark, scratch)
        rows = out.collect()
        out.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", final)) == 1
    assert len(rows) == docs.count() + 2
    assert [r.n_removed for r in rows if r.doc_id == 0] == [len(texts_of(docs)[0].encode())]
    assert [r.n_removed > 400 for r in rows if r.doc_id == 64 and r.n_bytes] == [True]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    data = np.round(rng.normal(size=(600, 16)), 3)
    data[500:540] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), part_rows=200).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = data.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q, near in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(near) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert len(got) == 12 and hits >= 0.9 * 60
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def clustered(n):
    rng = np.random.default_rng(8)
    return rng.normal(size=(40, 32))[rng.integers(0, 40, n)] + 0.1 * rng.normal(size=(n, 32))


def test_clustered_vectors_are_searched_in_part():
    data = clustered(8000)
    index, unit = ProjectedIndex(np.arange(8000), data, 5, 0.99), unit_rows(data)
    hits = 0
    for q in range(0, 8000, 80):
        nearest = np.argsort(-(unit @ unit[q]))[1:6]
        hits += len({i for _, i in index.search(q, data[q])} & set(nearest.tolist()))
    assert hits >= 0.95 * 500 and index.verified < 0.1 * 100 * 8000


def test_cells_cover_the_space_and_few_are_reached():
    points = project(unit_rows(clustered(6000)))
    cells = Cells(points[:2000], 16)
    own = cells.of(points)
    assert len(cells.low) == 16 and set(own) == set(range(16))
    assert all(c in cells.within(p, 0.0) for p, c in zip(points[::50], own[::50]))
    assert np.mean([len(cells.within(p, 20 * 0.02)) for p in points[::50]]) < 8
    assert Cells(points[:0], 4).of(points).max() == 0 and len(Cells(np.ones((50, 8)), 4).low) == 1


def test_neighbours_across_cells_and_copies(spark):
    """Clusters that cells divide, and one vector that makes up a third of all rows."""
    data = clustered(3000)
    data[2000:] = data[3]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 50 = 3")
    got = {}
    for r in nearest_neighbours(vectors, queries, part_rows=300).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[3] == [2000, 2001, 2002, 2003, 2004] and got[2003] == [3, 2000, 2001, 2002, 2004]
    unit, hits = unit_rows(data), 0
    for q, near in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(near) & set(np.lexsort((np.arange(3000), -score))[:5].tolist()))
    assert len(got) == 60 and hits >= 0.95 * 300


def test_parallel_vectors_tie_by_id(spark):
    rows = [(i, [0.3 * (i % 7 + 1), 0.1 * (i % 7 + 1), -0.7 * (i % 7 + 1)]) for i in range(40)] + [(50, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 20")).orderBy("rank").collect()
    exact = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) ** 0.5 * sum(y * y for y in b) ** 0.5)
    assert all(abs(r.score - exact(rows[20][1], rows[r.vec_id][1])) < 1e-12 for r in found)
    best = sorted((-r.score, r.vec_id) for r in nearest_neighbours(vectors, vectors.where("vec_id = 20"), k=39).collect())
    assert [(-r.score, r.vec_id) for r in found] == best[:5]


def test_page_text(spark):
    page = "<head><title>T</title></head><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>First  text of<br>it, long enough.<p>Second one here.</article><footer>&copy; x</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<![x <p"), (5, "<script>no")], "page_id long, html string")
    out = {r.page_id: (r.text, r.n_chars) for r in extract_pages(pages).collect()}
    text = "A & B\n\nFirst text of it, long enough.\n\nSecond one here."
    assert out[1] == (text, len(text)) and out[2] == out[3] == out[5] == ("", 0)
    model, right, total = default_model(), 0, 0
    for held_out in labelled_pages(100, seed=77):
        nodes = PageTree(held_out).nodes
        for node, label, odds in zip(nodes, is_content(nodes), model.marginals(nodes, clues(nodes))[0]):
            if node.tag == "#text":
                right, total = right + ((odds > 0) == label), total + 1
    assert right >= 0.95 * total


MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>About us.</a></li></ul></nav>"
STORY = "A paragraph that tells what happened on this day, and goes on for a while."


@pytest.mark.parametrize("page, blocks", [
    (f"{MENU}<article><h1>Title</h1><p>{STORY}</p><p><a href='/x'>A linked line of its own.</a></p><p>{STORY}</p></article>", ["Title", STORY, "A linked line of its own.", STORY]),
    (f"<div id='header'>My site</div>{MENU}<div id='main'><p>{STORY}</p><p>{STORY}</p></div><footer><p>© me</p></footer>", [STORY, STORY]),
    (f"{MENU}<article><h1>Title</h1><p>{STORY}</p></article><section class='comments'><h2>Comments</h2><div><b>ann</b><p>What a fine story this is.</p></div></section>", ["Title", STORY]),
])
def test_layouts_that_were_not_trained_on(page, blocks):
    """Made-up pages with links of their own, without marked article, and with comments longer than the article."""
    assert default_model().extract(f"<html><body>{page}</body></html>").split("\n\n") == blocks


@pytest.mark.parametrize("before, after", [
    ("<!doctype html><head><meta charset=utf-8><title>T</title><noscript><img src=x><p>No</p></noscript>", ""),
    ("<title>T</title><datalist id=d><option>No<option>No</datalist>", ""),
    ("<body><form><datalist><option value=x>No</form>", ""),
    ("<body><div><button><div><div>No</div>No</div>No</button>", "</div>"),
    ("<body><div><svg><svg><text>No</text></svg><text>No</text></svg>", "</div>"),
    ("<body><select><optgroup><option>No<optgroup><option>No</select>", ""),
    ("<body><div><noscript></div>No</noscript>", "</div>"),
])
def test_hidden_elements_end_where_readers_see_text(before, after):
    for content in ("<article><p>Seen", "Seen"):
        assert [n.text() for n in PageTree(before + content + after).nodes if n.tag == "#text"] == ["Seen"]


def test_perspectives(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "?"), (None, 0, "cy", "alone")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    ann = {r.turn: r for r in rows if r.conv_id == 1 and r.perspective == "ann"}
    assert len(rows) == 9 and [ann[i].role for i in range(4)] == ["system", "assistant", "user", "user"]
    assert ann[2].name == "bob" and ann[3].name is None and ann[2].loss_length == 0
    assert ann[1].rendered[ann[1].loss_start :][: ann[1].loss_length] == "hi<|im_end|>"


def test_quality_model_on_held_out_rows(spark, empty):
    rng = random.Random(8)
    rows = [(i, prose(rng, 80) if i % 2 else (prose(rng, 4) + " ") * 20, i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_quality_model(table.drop("label"), table.where("doc_id < 200").select("doc_id", "label"))
    held = table.where("doc_id >= 200").select("label", quality_score(model).alias("score")).collect()
    assert np.mean([(r.score > 0.5) == bool(r.label) for r in held]) > 0.95
    assert train_quality_model(empty, table.select("doc_id", "label").limit(0)).score(np.zeros((1, 10))) == 0.5
