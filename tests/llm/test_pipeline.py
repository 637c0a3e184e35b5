"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, n_chars long, score string, component_id string, row string"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone walks under bright early morning paper window answers".split()) + str(rng.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up texts: prose is good, rows of signs are bad.
    found = tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(i) if i % 2 else "### $$$ !!! " * 20) for i in range(1, 400)]
    rows += [(1000, prose(1)), (1001, prose(1) + " end"), (1002, prose(7) + "\n" + prose(1001)), (1003, prose(2000, 30_000))]
    rows += [(1004, None), (1005, ""), (1006, prose(1006)), (1006, prose(1006)), (1007, prose(1007)), (1007, prose(1008)), (None, prose(1009))]
    spark.createDataFrame([(i, t, len(t or ""), "s", "c", "r") for i, t in rows], SCHEMA).write.parquet(f"{found}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(1, 400)], "doc_id long, quality int").write.parquet(f"{found}/labels.parquet")
    return str(found)


def rows_of(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all(r[3:] == ("s", "c", "r") for r in map(tuple, rows))
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_stages_keep_columns_and_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = rows_of(cp.good_texts(spark, docs, folder))
    assert {i for i, _ in good if i and i < 400} == set(range(1, 400, 2)) and good.count((1006, prose(1006))) == 2
    kept = rows_of(cp.one_of_each(spark, docs, folder))
    ids = [i for i, _ in kept]
    assert {1, 2, 3, 1002, 1003, 1004, 1005, None} <= set(ids) and not {4, 1000, 1001} & set(ids)
    assert ids.count(1006) == 1 and ids.count(1007) == 2
    left = dict(rows_of(cp.without_repeats(spark, docs.where("doc_id not in (1006, 1007)"), folder)))
    assert left[1] == prose(1) and len(left[1002]) < len(prose(7)) + 10 + len(prose(1001)) and left[1004] in (None, "")
    assert len(left) == docs.count() - 5  # four rows with these ids, and the one without an id


def test_whole_pipeline_and_no_rows(spark, folder):
    packed = cp.run(spark, folder)
    assert {1, 1002, 1003, None} <= {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, none, folder).count() for _, stage in cp.STAGES] == [0, 0, 0, 0]
