"""Language, source and filter audits of a corpus, against SQL and plain Python. All texts are made up."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from compare import rows_of
from conftest import data_dir
from panelkit.llm import filter_audit, jobs, language_id, source_terms

DOCS = "doc_id long, text string, lang string, source string, n long, part string, term string, mask string, digest string"
LETTERS = {"xa": "aeioulmnrst", "xb": "aouzkwyjbdg", "xc": "éèaçntdlsur"}


def prose(rng, letters, words):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 12))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Three made-up languages with shared words, copies, odd texts, and columns that clash with result columns."""
    rng, rows = random.Random(5), []
    common = {lang: prose(rng, letters, 40).split() for lang, letters in LETTERS.items()}
    for i in range(240):
        lang = list(LETTERS)[i % 3]
        text = " ".join(rng.choices(common[lang], k=rng.randint(20, 90))) + " " + prose(rng, LETTERS[lang], 30)
        rows.append((i, text, lang, rng.choice(["a", "b", "b", "b", None, ""])))
    rows += [(300 + i, rows[7][1], "xa", "b") for i in range(40)] + [(250, rows[7][1].upper(), None, "a")]
    odd = [None, "", " \n", "123 #", "²½", "a", "É" * 3000, "one,two;three" * 30, "A1B2" * 40, "x" * 17, "abcdefgh abcdefghi abcdefgh", prose(rng, "abc", 30_000)]
    rows += [(400 + i, text, ["xa", None, "xd"][i % 3], "c") for i, text in enumerate(odd)]
    return spark.createDataFrame([(*row, 1, *["mine"] * 4) for row in rows], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, i % 2 if i % 5 else None, int(i % 7 == 0), "mine") for i in range(0, 420, 3)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int, part string")


def expected(sql, **tables):
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return rows_of(connection.sql(sql).fetchall())


def found(df):
    return rows_of(tuple(r) for r in df.collect())


def test_sources_are_compared_as_in_sql(docs):
    assert found(source_terms.source_divergence(docs)) == expected(source_terms.SOURCE_DIVERGENCE_SQL, documents=docs)
    assert found(source_terms.source_divergence(docs, block_terms=7)) == found(source_terms.source_divergence(docs))
    assert source_terms.source_divergence(docs.limit(0)).count() == 0


def test_terms_match_a_plain_count(docs):
    counts = Counter()
    for r in docs.collect():
        for term in "".join(c.lower() if "A" <= c <= "Z" else c if "a" <= c <= "z" or ord(c) > 127 else " " for c in r.text or "").split(" "):
            if term:
                counts[r.lang or "", r.source or "", term] += 1
    got = source_terms.term_counts(docs).collect()
    assert {(r.lang, r.source, r.term): r.n for r in got} == counts and len(got) == len(counts)


def test_filters_are_audited_as_in_sql(docs, labels):
    want = expected(filter_audit.FILTER_AUDIT_SQL, documents=docs, labels=labels)
    assert found(filter_audit.audit_filters(docs, labels)) == want and len(want) == 600 * 4
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_a_crowded_sketch_changes_no_result(docs, labels):
    """With far fewer cells than texts nothing is cleared, and the exact step settles every text."""
    want = found(filter_audit.audit_filters(docs, labels))
    bits = filter_audit.repeated_cells(filter_audit.judged(docs).select("digest"), 1024)
    assert len(bits) == 128 and bits.any() and found(filter_audit.audit_filters(docs, labels, sketch_cells=1024)) == want


def test_rows_without_an_id_are_no_copies(spark, labels):
    rows = [(None, "same"), (3, "same"), (3, "same"), (5, "same"), (5, "other"), (None, None), (6, ""), (7, None)]
    audit = filter_audit.audit_filters(spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string"), labels)
    assert audit.where("filter_order = 'EABCD' AND step = 1").collect()[0].removed == 2  # ids 5 and 7


def test_letter_runs_match_a_plain_count(monkeypatch):
    text = "Ab, c1É" * 50
    plain = " " + text.lower().replace(", ", " ").replace("1", " ") + " "
    whole = language_id.letter_runs(text)
    assert whole[1].sum() == sum(len(plain) - n + 1 for n in range(1, 5))
    monkeypatch.setattr(language_id, "SLICE", 7)
    assert all((a == b).all() for a, b in zip(whole, language_id.letter_runs(text)))


def test_languages_of_held_out_texts(docs):
    model = language_id.train_language_model(docs.where("doc_id % 4 > 0 AND doc_id < 400"), most_docs=30)
    assert model.languages == list(LETTERS) and np.allclose(np.exp(model.odds).sum(axis=0), 1)
    out = docs.select("doc_id", "text", "lang", language_id.language_of(docs, model).alias("found")).collect()
    held_out = [r.found.lang_pred == r.lang for r in out if r.doc_id < 240 and r.doc_id % 4 == 0]
    assert len(held_out) == 60 and np.mean(held_out) > 0.95
    assert all(0 <= r.found.score <= 1 for r in out) and len(out) == docs.count()
    assert {r.doc_id for r in out if r.found.lang_pred == "und"} == {400, 401, 402, 403, 404}


def test_without_labels_no_language_is_known(docs):
    model = language_id.train_language_model(docs.limit(0))
    assert {r[0].lang_pred for r in docs.select(language_id.language_of(docs, model)).collect()} == {"und"}


def test_jobs_over_tables(spark):
    folder = data_dir("0.001")
    tables = {name: jobs.table(spark, folder, name) for name in ("documents", "labels")}
    assert found(jobs.filter_audit(spark, folder)) == expected(filter_audit.FILTER_AUDIT_SQL, **tables)
    assert found(jobs.source_audit(spark, folder)) == expected(source_terms.SOURCE_DIVERGENCE_SQL, **tables)
    known = {r.doc_id: r.lang for r in tables["documents"].collect()}
    out = jobs.predicted_languages(spark, folder).collect()
    held_out = [r.lang_pred == known[r.doc_id] for r in out if r.held_out]
    assert len(out) == len(known) and np.mean(held_out) > 0.95
