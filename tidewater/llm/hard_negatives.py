"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Vectors lie in blocks, column by column.  An anchor reads a block's columns in the order
of its own largest components.  After every few columns, the least and the most that the
columns left over can still add to a score tell which rows can no longer be wanted, and
these leave the list of candidates; only the last ones get an exact score.  One scan finds the best
rows of the anchor's label, a second one the rows whose scores lie just below theirs.

Anchors are a query set: each block meets each group of anchors once, and gives at most
a few rows for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table, stored

#: Rows in a block and anchors in a group, at most; smaller blocks keep all cores busy.
BLOCK_ROWS, SMALL_BLOCK, GROUP_ANCHORS = 1 << 16, 1 << 12, 1 << 16
#: Columns read between two looks at the candidates.
STEP = 8
FOUND = "anchor_id long, positive_id long, vec_id long, score long"


class Block:
    """The vectors of a block, column by column and in the order of their ids."""

    def __init__(self, rows: pa.Table, scale: int):
        rows = rows.sort_by("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(vectors_of(rows["embedding"], scale).T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that can be among the first ``count`` of any window of scores, and their exact scores."""
        width = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        ends = np.sort(np.stack([anchor[order] * self.least[order], anchor[order] * self.most[order]]), axis=0)
        left_least, left_most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in ends)
        scores = np.zeros(len(rows))
        for at in range(0, width, STEP):
            part = order[at : at + STEP]
            scores += anchor[part] @ (self.columns[part] if len(rows) == len(self.ids) else self.columns[part[:, None], rows])
            least, most = scores + left_least[min(at + STEP, width)], scores + left_most[min(at + STEP, width)]
            wanted = np.zeros(len(rows), bool)
            for low, high in windows:
                sure = least[(least >= low) & (most <= high)]
                if len(sure) > count:
                    low = max(low, np.partition(sure, -count)[-count])
                wanted |= (most >= low) & (least <= high)
            if not wanted.all():
                rows, scores = rows[wanted], scores[wanted]
        return rows, scores

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """The places of the ``count`` highest scores; of equal ones the smallest ids, which come first anyway."""
        if len(rows) > count:
            kept = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
            return kept[np.argsort(-scores[kept], kind="stable")][:count]
        return np.arange(len(rows))


def vectors_of(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """The components times ``scale``, rounded down; shorter vectors end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _positives(scale: int, count: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """The closest other rows of each anchor's label in one block."""
        out = []
        if len(rows) and len(anchors):
            block = Block(rows, scale)
            members = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels).tolist()}
            for anchor_id, label, vector in zip(*(anchors[c].to_pylist() for c in ("anchor_id", "own_label")), vectors_of(anchors["anchor"], scale)):
                mine = members.get(label, np.empty(0, np.int64))
                found, scores = block.scan(vector, mine[block.ids[mine] != anchor_id], [(-np.inf, np.inf)], count)
                out += [(anchor_id, None, int(block.ids[found[i]]), int(scores[i])) for i in block.first(found, scores, count)]
        return _found(out)

    return find


def _negatives(scale: int, count: int, least: int, most: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """The rows of other labels in one block that score nearly as high as each positive."""
        out = []
        if len(rows) and len(anchors):
            block = Block(rows, scale)
            others = {label: np.flatnonzero(block.labels != label) for label in set(anchors["own_label"].to_pylist())}
            columns = [anchors[c].to_pylist() for c in ("anchor_id", "own_label", "positives")]
            for anchor_id, label, positives, vector in zip(*columns, vectors_of(anchors["anchor"], scale)):
                windows = {p["score"]: (least * p["score"] / 100, most * p["score"] / 100) for p in positives}
                # The scan's limits are rounded outwards; the scores are compared as whole numbers.
                found, scores = block.scan(vector, others[label], [(low - 1, high + 1) for low, high in windows.values() if low <= high], count + 1)
                for p in positives:
                    inside = np.flatnonzero((100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"]))
                    out += [(anchor_id, p["vec_id"], int(block.ids[found[i]]), int(scores[i])) for i in inside[block.first(found[inside], scores[inside], count)]]
        return _found(out)

    return find


def _found(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], ["anchor_id", "positive_id", "vec_id", "score"])


def _first(count: int) -> Column:
    """The ``count`` highest scores of a group, then the smallest ids; blocks have sent at most as many each."""
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, count)
    return F.transform(ranked, lambda r: F.struct(r["vec_id"].alias("vec_id"), (-r["below"]).alias("score")))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its ``positives`` closest rows of the same label, the ``negatives`` best rows of other labels.

    ``vectors`` has vec_id, label and embedding.  A score is the inner product of components
    times ``scale``, rounded down, and exact up to components of about 30,000.  A negative's score lies between the two
    percentages of the positive's score.  Higher scores come first, then smaller ids.

    Rows with a null label, vector or id, or a component that is null or not finite, take no part; shorter
    vectors end in zeros.  Of rows with the same id the one with the smallest label and vector
    counts.  An empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    one_each = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = stored(one_each.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding", is_anchor.alias("is_anchor")), "clean-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    cores = spark.sparkContext.defaultParallelism
    blocks = max(-(-n_rows // BLOCK_ROWS), min(2 * cores, -(-n_rows // SMALL_BLOCK)), 1)
    groups = max(-(-n_anchors // GROUP_ANCHORS), 1)

    def dealt(df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block or group, once for each one of the other kind."""
        keyed = df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
        return keyed.repartition(min(blocks * groups, 64 * cores), "block", "group")

    def meet(anchors: DataFrame, find) -> DataFrame:
        """What ``find`` gives for every block and every group of anchors."""
        left = dealt(rows.select("vec_id", "label", "embedding"), "vec_id", "block", blocks, "group", groups).groupBy("block", "group")
        return left.cogroup(dealt(anchors, "anchor_id", "group", groups, "block", blocks).groupBy("block", "group")).applyInArrow(find, FOUND)

    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("embedding").alias("anchor"))
    closest = meet(anchors, _positives(scale, positives)).groupBy("anchor_id").agg(_first(positives).alias("positives"))
    known = stored(anchors.join(closest, "anchor_id"), "anchors-with-positives")
    found = meet(known, _negatives(scale, negatives, least_percent, most_percent)).groupBy("anchor_id", "positive_id").agg(_first(negatives).alias("negatives"))
    scores = known.select("anchor_id", F.inline("positives").alias("positive_id", "positive_score"))
    ranked = found.select("anchor_id", "positive_id", F.posexplode("negatives").alias("at", "n"))
    return ranked.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"), "positive_score", F.col("n.score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh one is filed under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
