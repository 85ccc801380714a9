"""The stages of the corpus pipeline, one after the other, on a small table with odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline

DOCS = (
    "doc_id long, text string, lang string, source string, n_chars long, class_id string, kept string, ranges string, "
    "target string, shard string, size string, bucket string, start string"
)


def prose(rng, words):
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def table(spark, texts):
    """Each text with its id; the columns after n_chars clash with names that the operators use."""
    rows = [(i, t, "en" if i and i % 3 else None, "a" if i and i % 2 else None, len(t or ""), *["mine"] * 8) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def test_stages_pass_on_what_they_should(spark, tmp_path):
    rng = random.Random(12)
    clean = [prose(rng, rng.randint(60, 300)) for _ in range(40)]
    passage = prose(rng, 80)
    texts = list(enumerate(clean))
    texts += [(40, clean[0]), (41, clean[1] + " tail"), (2, clean[2]), (None, prose(rng, 90)), (42, None), (43, ""), (44, "few words")]
    short, few = (" ".join("".join(rng.choices("abdeilmnorstu", k=size)) for _ in range(n)) for size, n in ((4, 60), (6, 44)))
    texts += [(48, f"{prose(rng, 70)} {short}"), (49, f"{short} {prose(rng, 70)}"), (50, f"{few} {prose(rng, 70)}"), (51, f"{prose(rng, 70)} {few}")]
    texts += [(45, f"{prose(rng, 70)} {passage}"), (46, f"{passage} {prose(rng, 70)}"), (47, prose(rng, 20_000))]
    docs, seen = table(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert name == "packing" or out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs.collect()

    ids = {name: sorted(r.doc_id for r in rows if r.doc_id is not None) for name, rows in seen.items()}
    assert ids["quality rules"] == sorted([*range(42), 2, *range(45, 52)])
    assert ids["near duplicates"] == ids["repeated passages"] == [*range(40), *range(45, 52)]
    after = {r.doc_id: r for r in seen["repeated passages"]}
    assert all(after[i].text == clean[i] for i in range(40)) and after[0].kept == "mine"
    assert passage[50:-50] not in after[45].text + after[46].text
    assert short[5:-5] not in after[48].text + after[49].text
    assert few in after[50].text and few in after[51].text  # as long, but only 44 words
    words = sum(len(r.text.split()) for r in seen["repeated passages"])
    assert sum(len(r.text.split()) for r in seen["source mix"]) == pytest.approx(words, abs=2)
    assert {r.doc_id for r in seen["packing"]} == {*ids["source mix"], None}
    assert all(sum(r.doc_id is None for r in seen[name]) > 0 for name in seen)  # the row without an id stays


def test_an_empty_table_passes_through(spark):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
