"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated first. Each label's vectors are hash-partitioned into shards of bounded size,
every shard is queried with the vectors of every shard of the same label, and verified links are merged into
connected components. A task holds at most two groups of four shards and emits a count and one edge per linked
vector rather than all pairs. A label with s shards needs s(s + 1) / 2 searches, so very large tables should use
labels that act as blocking keys, such as coarse cluster ids.
"""

from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from eventlens.llm.arrays import to_list_array, records
from eventlens.llm.shard_search import Links, SearchConfig, Shard, link_shards
from eventlens.operators.combine import join_skewed_lookup, salted_join
from eventlens.operators.components import connected_components
from eventlens.scratch import materialize, materialize_summary

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_SHARDS_PER_GROUP = 4
_LINKED_NODES_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "n": pa.int64(), "root": pa.int64()})
)
_REPORT_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "other": pa.int64(),
        "beam": pa.int64(),
        "recall": pa.float64(),
        "linked": _LINKED_NODES_TYPE,
    }
)


@dataclass(frozen=True)
class NearDuplicates:
    """Search results: ``vec_id, n_links, component_id`` per vector, and ``beam`` and audited ``recall`` per shard pair."""

    vectors: DataFrame
    audits: DataFrame


def find_near_duplicates(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> NearDuplicates:
    """Link ``vec_id, embedding, label`` rows that share a label and meet the cosine similarity threshold.

    Similarities are verified in double precision, so there are no false positives, but links may be missed as
    reflected in the audited recall. ``n_links`` is the number of other rows linked directly, and ``component_id``
    is the minimum id in the connected component.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Each row counts as a separate vector, so duplicate rows
    link to each other, and a row with a null id still connects its neighbours. Other columns are ignored, and empty
    input produces empty output.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = F.coalesce(
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    stored_vector = (
        F.col("embedding")
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else vector
    )
    valid_rows = embeddings.where(is_valid).select(
        "vec_id", "label", stored_vector.alias("embedding")
    )
    distinct_vectors = valid_rows.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    shards = materialize(_build_shards(distinct_vectors, config))
    reports = shards.select(*_REPORT_SCHEMA.names).union(
        materialize(_search_shard_pairs(shards, config))
    )
    linked_nodes = reports.select(F.inline("linked"))
    components = connected_components(
        linked_nodes.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    nodes = distinct_vectors.select(
        "node", "copies", "least", _embedding_digest()
    ).join(components, "node", "left")
    nodes = nodes.join(
        linked_nodes.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
    )
    n_links = (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    component = F.coalesce("component", "node").alias("component")
    nodes = materialize_summary(nodes.select("digest", "least", n_links, component))
    component_ids = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    vector_results = salted_join(
        nodes, component_ids, ["component"], salt="digest"
    ).select("digest", "n_links", "component_id")

    valid_results = salted_join(
        valid_rows.select("vec_id", _embedding_digest()),
        vector_results,
        ["digest"],
        salt="vec_id",
    ).drop("digest")
    invalid_results = embeddings.where(~is_valid).select(
        "vec_id", F.lit(0).cast("long"), "vec_id"
    )
    return NearDuplicates(valid_results.union(invalid_results), reports.drop("linked"))


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, used as a join key to avoid shuffling the vectors."""
    return F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    ).alias("digest")


def _build_shards(distinct_vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per shard with its vector space, that space's ``shards`` count and the intra-shard search report.

    The intra-shard search runs in the task that builds the index. The ``graph`` is serialized only if the vector
    space has other shards that need to query it.
    """
    vectors = distinct_vectors.withColumn("dimensions", F.size("embedding"))
    shard_counts = vectors.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.ceil(F.count("*") / config.shard_size).alias("shards")
    )
    sharded = join_skewed_lookup(
        vectors, materialize_summary(shard_counts), _VECTOR_SPACE_KEYS
    ).withColumn("draw", F.xxhash64("embedding"))
    keys = [*_VECTOR_SPACE_KEYS, "shards", "shard"]
    sharded = sharded.withColumn("shard", F.pmod("draw", "shards")).select(
        *keys, "draw", "node", "copies", "embedding"
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        matrix = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
        shard = Shard.build(
            rows["node"].to_numpy(), rows["copies"].to_numpy(), matrix, config.threshold
        )
        shard_id = rows["shard"][0].as_py()
        is_only_shard = rows["shards"][0].as_py() == 1
        report = _build_report(shard_id, shard_id, link_shards(shard, shard, config))
        for name in (*_VECTOR_SPACE_KEYS, "shards"):
            report = report.append_column(name, rows[name][:1])
        return report.append_column(
            "graph",
            pa.array([None if is_only_shard else shard.to_bytes()], pa.binary()),
        )

    extra_columns = sharded.select(
        *_VECTOR_SPACE_KEYS, "shards", F.lit(None).cast("binary").alias("graph")
    )
    schema = StructType([*from_arrow_schema(_REPORT_SCHEMA), *extra_columns.schema])
    return (
        sharded.repartition(_task_count(sharded), *keys)
        .groupBy(*keys)
        .applyInArrow(build_shard, schema)
    )


def _search_shard_pairs(shards: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one search report per pair of distinct shards in a vector space.

    Shards are processed in pairs of groups, so each graph is shuffled once per group rather than once per shard.
    """

    def search_group_pair(rows: pa.Table) -> pa.Table:
        group_pair = rows["low"][0].as_py(), rows["high"][0].as_py()
        graphs = dict(zip(rows["shard"].to_pylist(), rows["graph"]))
        reports = [
            _build_report(
                *pair,
                link_shards(
                    *(Shard.from_bytes(graphs[shard_id].as_py()) for shard_id in pair),
                    config
                )
            )
            for pair in combinations(sorted(graphs), 2)
            if tuple(shard_id // _SHARDS_PER_GROUP for shard_id in pair) == group_pair
        ]
        return pa.concat_tables([_REPORT_SCHEMA.empty_table(), *reports])

    shard_group = F.floor(F.col("shard") / _SHARDS_PER_GROUP)
    last_group = F.floor((F.col("shards") - 1) / _SHARDS_PER_GROUP)
    replicated = shards.where(F.col("shards") > 1).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_group))
    )
    replicated = replicated.withColumns(
        {
            "low": F.least(shard_group, "partner"),
            "high": F.greatest(shard_group, "partner"),
        }
    )
    keys = [*_VECTOR_SPACE_KEYS, "low", "high"]
    grouped = (
        replicated.select(*keys, "shard", "graph")
        .repartition(_task_count(shards), *keys)
        .groupBy(*keys)
    )
    return grouped.applyInArrow(search_group_pair, from_arrow_schema(_REPORT_SCHEMA))


def _build_report(shard_id: int, other_shard_id: int, links: Links) -> pa.Table:
    linked_nodes = to_list_array(
        [len(links.nodes)], records(node=links.nodes, n=links.counts, root=links.roots)
    )
    return pa.table(
        [[shard_id], [other_shard_id], [links.beam], [links.recall], linked_nodes],
        schema=_REPORT_SCHEMA,
    )


def _task_count(df: DataFrame) -> int:
    """Return an explicit partition count, so AQE does not coalesce small but CPU-intensive graph partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
