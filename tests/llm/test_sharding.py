import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    physical_plan,
    with_conflicting_columns,
)
from waybill.llm.sharding import assign_shards, write_shards


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_within_tolerance_with_one_third_duplicates(spark):
    text = expr(
        "if(id % 3 = 0, repeat('hot', 30), repeat(string(id DIV 6), int(id DIV 6 % 50)))"
    )
    docs = spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    sharded = assign_shards(docs, 5, tolerance=0.01)
    shards = group_by_shard(sharded.collect())

    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert list(shards) == list(range(5))
    assert sum(map(len, shards.values())) == 9000
    assert all(abs(size * 5 / sum(sizes) - 1) <= 0.01 for size in sizes)
    shards_per_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert sum(count - 1 for count in shards_per_text.values()) < len(shards)


def test_duplicate_rows_are_split_to_meet_tolerance_and_preserve_key_order(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 2000 WHEN 1 THEN 2001 ELSE id END AS doc_id"
    docs = spark.range(9000).selectExpr(doc_id_expr, "'same' AS text")
    sharded = assign_shards(docs, 5, key=col("doc_id"))
    shards = group_by_shard(sharded.collect())

    assert sharded.columns == ["doc_id", "text", "size", "shard", "slot"]
    assert all(abs(len(shards[shard]) / 1800 - 1) <= 0.01 for shard in range(5))
    ids_in_shard_order = [row.doc_id for rows in shards.values() for row in rows]
    assert ids_in_shard_order == sorted(row.doc_id for row in docs.collect())


def test_null_ids_and_texts_do_not_cause_partition_skew(spark):
    docs = with_conflicting_columns(documents(spark, [(None, None)] * 2000))
    rows = (
        assign_shards(docs, 1)
        .select("slot", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.slot for row in rows) == list(range(2000))
    assert max(Counter(row.task for row in rows).values()) <= 400


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(
        assign_shards(spark.range(99).selectExpr("id doc_id", "'a' text"), 3)
    )
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    rows = make_edge_case_corpus()
    result = assign_shards(
        with_conflicting_columns(documents(spark, rows)), 24
    ).collect()

    assert set(group_by_shard(result)) <= set(range(24))
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 8 for row in result)
    assert {(row.key, row.place, row["with.dot"]) for row in result} == {("extra",) * 3}


def test_shards_are_written_in_key_order(spark, tmp_path):
    docs = spark.range(500).selectExpr("id * id AS doc_id", "'same' AS text")
    write_shards(assign_shards(docs, 3, key=col("doc_id")), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ids = [
        value for file in files for value in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert ids == [n * n for n in range(500)]


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
