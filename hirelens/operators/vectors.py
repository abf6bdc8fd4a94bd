"""Feature vectors, dense towers and exact top-k dot-product retrieval.

* ``pool_embeddings`` looks up one vector per facet token and averages the
  skill vectors of each posting, as joins and grouped averages.
* ``encode_tower`` runs dense layers over a whole table in Arrow batches
  (``mapInPandas``); only the fixed-size dense weights travel with the task.
* ``top_k_dot`` is exact retrieval.  Queries and candidates are cut into
  blocks of bounded size; each (query block, candidate block) pair meets in
  one ``cogroup`` task that multiplies the two matrices and keeps only the
  k best candidates per query, so no step materialises all pairs.  The
  winners of several candidate blocks are merged with a top-k window per query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.scoring import scale_into_five
from hirelens.session import cut_lineage

FACET_VOCABS = (("job", "job_id"), ("location", "location"), ("level", "level"), ("category", "category"))


# ---------------------------------------------------------------- pooling

def pool_embeddings(
    postings: DataFrame, vocabulary: DataFrame, vectors: DataFrame, dim: int,
    facets: Sequence[tuple[str, str]] = FACET_VOCABS, skill_vocab: str = "skill",
) -> DataFrame:
    """(job_id, features): facet vectors in ``facets`` order, then the mean skill vector.

    ``vocabulary`` is (vocab, token, idx) with 0 meaning unknown; ``vectors``
    is (vocab, idx, vector) and holds an entry for idx 0 of every vocabulary.
    Null or unknown tokens take the idx-0 vector.  Each skill element counts,
    repeats too; a posting without skills gets zeros.
    """
    slots = [F.struct(F.lit(i).alias("slot"), F.lit(v).alias("vocab"), F.col(c).cast("string").alias("token"))
             for i, (v, c) in enumerate(facets)]
    facet_rows = postings.select("job_id", F.inline(F.array(*slots)))
    skill_rows = postings.select(
        "job_id", F.lit(len(facets)).alias("slot"), F.lit(skill_vocab).alias("vocab"),
        F.explode("skills").alias("token"))
    tokens = facet_rows.unionByName(skill_rows)
    voc = vocabulary.select("vocab", "token", "idx")
    with_idx = tokens.join(voc, ["vocab", "token"], "left").withColumn("idx", F.coalesce("idx", F.lit(0)))
    with_vec = with_idx.join(vectors.select("vocab", "idx", "vector"), ["vocab", "idx"])
    per_slot = with_vec.groupBy("job_id", "slot").agg(
        F.array(*[F.avg(F.col("vector")[d]) for d in range(dim)]).alias("v"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    slots_out = [F.first(F.when(F.col("slot") == i, F.col("v")), ignorenulls=True) for i in range(len(facets) + 1)]
    per_job = per_slot.groupBy("job_id").agg(*[s.alias(f"_s{i}") for i, s in enumerate(slots_out)])
    parts = [F.col(f"_s{i}") for i in range(len(facets))] + [F.coalesce(F.col(f"_s{len(facets)}"), zeros)]
    return per_job.select("job_id", F.concat(*parts).alias("features"))


# ---------------------------------------------------------------- dense towers

def dense_forward(x: np.ndarray, layers: Sequence[np.ndarray]) -> np.ndarray:
    """x @ W for each layer (shape in × out); ReLU after every layer but the last."""
    for i, w in enumerate(layers):
        x = x @ w
        if i < len(layers) - 1:
            x = np.maximum(x, 0.0)
    return x


def encode_tower(features: DataFrame, layers: Sequence[np.ndarray], key: str = "job_id",
                 col: str = "features", out: str = "vector") -> DataFrame:
    """(key, out): every row's ``col`` passed through the dense ``layers`` in Arrow batches."""
    weights = [np.asarray(w, dtype=np.float64) for w in layers]
    key_type = dict(features.dtypes)[key]

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[col].to_numpy()).astype(np.float64)
            y = dense_forward(x, weights)
            yield pd.DataFrame({key: pdf[key].to_numpy(), out: list(y)})

    return features.select(key, col).mapInPandas(run, f"{key} {key_type}, {out} array<double>")


def mean_vectors(rows: DataFrame, owner: str, vectors: DataFrame, key: str = "job_id",
                 vec: str = "vector", dim: int | None = None) -> DataFrame:
    """(owner, vector): component-wise mean of the vectors of each owner's rows (repeats weighted).

    Rows whose key has no vector are skipped.  A first aggregation per
    (owner, key) counts repeats, so a very active owner contributes one row
    per distinct key to the join and the final average.
    """
    if dim is None:
        dim = len(vectors.select(vec).first()[0])
    counts = rows.groupBy(owner, key).agg(F.count("*").alias("_w"))
    joined = counts.join(vectors.select(key, vec), key)
    sums = [F.sum(F.col(vec)[d] * F.col("_w")) / F.sum("_w") for d in range(dim)]
    return joined.groupBy(owner).agg(F.array(*sums).alias(vec))


# ---------------------------------------------------------------- exact top-k

BLOCK_ROWS = 4096
BLOCK_ENTRIES = 1 << 23
COLUMNS = 2048
QUERY_ROWS = 512
CANDIDATE_ROWS = 8192
QUERY_BLOCKS = 96
QUERY_BLOCK_ROWS = 1 << 15
CAND_BLOCK_ROWS = 1 << 18


def _side(df: DataFrame, id_col: str, vec: str, at: str | None, out: str, block_rows: int, spread: int = 1) -> tuple[DataFrame, int]:
    """One side's (id, positions, values), materialised once and cut into blocks of bounded rows and values.

    There are ``spread`` blocks at least, as long as each gets ``QUERY_ROWS`` rows.
    """
    positions = F.col(at).cast("array<long>") if at else F.lit(None).cast("array<long>")
    df = df.select(F.col(id_col).alias(out), positions.alias("_at"), F.col(vec).alias("_v"))
    df = cut_lineage(df, "retrieval-side")
    n, values = df.agg(F.count("*"), F.coalesce(F.sum(F.size("_v")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / block_rows), math.ceil(values / BLOCK_ENTRIES), min(spread, math.ceil(n / QUERY_ROWS)))
    return df.withColumn("_blk", F.pmod(F.xxhash64(out), F.lit(blocks)).cast("int")), blocks


def _meetings(queries: DataFrame, candidates: DataFrame, query_id: str, cand_id: str, vec: str, at: str | None,
              query_rows: int, cand_rows: int, spread: int = 1) -> tuple:
    """Both sides grouped so that each query block meets each candidate block once."""
    q, nq = _side(queries, query_id, vec, at, "_q", query_rows, spread)
    c, nc = _side(candidates, cand_id, vec, at, "_c", cand_rows)
    q = q.select("_q", "_at", "_v", F.col("_blk").alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(nc - 1))).alias("cb"))
    c = c.select("_c", "_at", "_v", F.col("_blk").alias("cb"), F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("qb"))
    return q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))


def _entries(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and value of every entry, ordered by position."""
    row = np.repeat(np.arange(len(side)), [len(x) for x in side["_at"]])
    at, value = np.concatenate(side["_at"].to_numpy()), np.concatenate(side["_v"].to_numpy())
    order = np.argsort(at, kind="stable")
    return row[order], at[order], value[order]


def _filled(entries: tuple[np.ndarray, np.ndarray, np.ndarray], columns: np.ndarray, rows: int) -> np.ndarray:
    row, at, value = entries
    part = slice(np.searchsorted(at, columns[0]), np.searchsorted(at, columns[-1], side="right"))
    column = np.searchsorted(columns, at[part])
    known = columns[column] == at[part]
    out = np.zeros((rows, len(columns)))
    out[row[part][known], column[known]] = value[part][known]
    return out


def _products(q: pd.DataFrame, c: pd.DataFrame, sparse: bool, columns: int) -> np.ndarray:
    """Dot product of every query with every candidate; sparse vectors are filled in ``columns`` positions at a time."""
    if not sparse:
        return np.stack(q["_v"].to_numpy()).astype(np.float64) @ np.stack(c["_v"].to_numpy()).astype(np.float64).T
    ours, theirs = _entries(q), _entries(c)
    shared = np.intersect1d(ours[1], theirs[1])
    total = np.zeros((len(q), len(c)))
    for lo in range(0, len(shared), columns):
        part = shared[lo: lo + columns]
        total += _filled(ours, part, len(q)) @ _filled(theirs, part, len(c)).T
    return total


def _matrix(side: pa.Table) -> np.ndarray:
    """The vectors of ``_v`` as the rows of one matrix."""
    return pc.list_flatten(side["_v"]).to_numpy().astype(np.float64).reshape(len(side), -1)


def _best(row: np.ndarray, col: np.ndarray, value: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's k largest values, smaller columns first among equals, in that order."""
    order = np.lexsort((col, -value, row))
    row, col, value = row[order], col[order], value[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep], value[keep]


def largest_dots(q: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of q, row of c, product) of the k largest products per row of ``q``, in order.

    Rows of ``c`` are tried from the longest vector on, each time twice as many.
    A row of ``q`` is done once its length times the next vector's can't reach
    its k-th best product.  Single precision only picks out what may be among the
    best, with room for its rounding errors; the products are in double precision.
    A row of zeros ties with everything and gets the first rows of ``c``.
    """
    lengths = np.linalg.norm(c, axis=1)
    order = np.argsort(-lengths, kind="stable")
    lengths, thin, found = lengths[order], c[order].astype(np.float32), []
    for lo in range(0, len(q), QUERY_ROWS):
        ours = q[lo: lo + QUERY_ROWS]
        size, thin_q = np.linalg.norm(ours, axis=1), ours.astype(np.float32)
        zero, m = np.flatnonzero(size == 0), min(k, len(c))
        least = np.where(size == 0, np.inf, -np.inf)
        best = (np.repeat(zero, m), np.tile(np.arange(m), len(zero)), np.zeros(m * len(zero)))
        start, end = 0, min(len(c), max(4 * k, 1024))
        while start < len(c):
            slack = (q.shape[1] + 4) * 2.0 ** -23 * size * lengths[start] + 1e-30
            active = np.flatnonzero(size * lengths[start] + slack >= least)
            if not len(active):
                break
            floor, parts = (least - slack)[active], [best]
            step = CANDIDATE_ROWS if start else end
            for at in range(start, end, step):
                scores = thin_q[active] @ thin[at: min(at + step, end)].T
                if start == 0 and end > k:  # nothing is known yet: take this first piece's k-th largest
                    floor = np.partition(scores, end - k, axis=1)[:, end - k] - 2 * slack[active]
                row, col = np.divmod(np.flatnonzero(scores >= floor.astype(np.float32)[:, None]), scores.shape[1])
                row, col = active[row], order[at + col]
                parts.append((row, col, np.einsum("ij,ij->i", ours[row], c[col])))
            best = _best(*(np.concatenate(x) for x in zip(*parts)), k)
            last = np.searchsorted(best[0], np.arange(len(ours)), side="right") - 1
            full = (np.bincount(best[0], minlength=len(ours)) == k) & (size > 0)
            least[full] = best[2][last[full]]
            start, end = end, min(len(c), 2 * end)
        found.append((best[0] + lo, *best[1:]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _top_k_dense(queries: DataFrame, candidates: DataFrame, k: int, query_id: str, cand_id: str, vec: str) -> DataFrame:
    """``top_k_dot`` of vectors of one length.

    Candidates make one block as long as they fit, so queries and winners are rarely copied.
    """
    q_type, c_type = dict(queries.dtypes)[query_id], dict(candidates.dtypes)[cand_id]
    q = cut_lineage(queries.select(F.col(query_id).alias("_q"), F.col(vec).alias("_v")), "retrieval-side")
    c = cut_lineage(candidates.select(F.col(cand_id).alias("_c"), F.col(vec).alias("_v")), "retrieval-side")
    (n, values), (_, theirs) = (x.agg(F.count("*"), F.coalesce(F.sum(F.size("_v")), F.lit(0))).first() for x in (q, c))
    nc = max(1, math.ceil(theirs / BLOCK_ENTRIES))
    nq = max(1, min(QUERY_BLOCKS, math.ceil(n / QUERY_ROWS)), math.ceil(values / BLOCK_ENTRIES))
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    q = q.select("_q", "_v", block("_q", nq).alias("qb"), every(nc).alias("cb")).repartition(nq * nc, "qb", "cb")
    c = c.select("_c", "_v", block("_c", nc).alias("cb"), every(nq).alias("qb")).repartition(nq * nc, "qb", "cb")

    def best(ours: pa.Table, those: pa.Table) -> pa.Table:
        those = those.take(pc.sort_indices(those["_c"]))
        if len(ours) and len(those):
            row, col, value = largest_dots(_matrix(ours), _matrix(those), k)
        else:
            row, col, value = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        place = np.arange(len(row)) - np.searchsorted(row, row) + 1
        return pa.table({"_q": ours["_q"].take(pa.array(row)), "rank": pa.array(place, pa.int32()),
                         "_c": those["_c"].take(pa.array(col)), "raw": value})

    top = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInArrow(best, f"_q {q_type}, rank int, _c {c_type}, raw double")
    if nc > 1:
        w = Window.partitionBy("_q").orderBy(F.col("raw").desc(), F.col("_c").asc())
        top = top.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
    return top.select(F.col("_q").alias(query_id), "rank", F.col("_c").alias(cand_id), "raw")


def top_k_dot(
    queries: DataFrame, candidates: DataFrame, k: int, query_id: str, cand_id: str,
    vec: str = "vector", at: str | None = None, block_rows: int = BLOCK_ROWS, columns: int = COLUMNS,
) -> DataFrame:
    """(query_id, rank, cand_id, raw): the k candidates of largest dot product per query.

    Ties go to the smaller candidate id.  Ids must be of an orderable type;
    the candidate id column is returned with the name ``cand_id``.

    With ``at``, vectors are sparse: column ``at`` lists each value's
    position, of which there may be any number, and only positive products
    are returned.  ``block_rows`` of them are multiplied at a time; a task has
    more, so that few copies of them and few winners are shuffled.
    """
    if at is None:
        return _top_k_dense(queries, candidates, k, query_id, cand_id, vec)
    q_type = dict(queries.dtypes)[query_id]
    c_type = dict(candidates.dtypes)[cand_id]

    def best(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(cdf) == 0:
            return pd.DataFrame({"_q": qdf["_q"].iloc[:0].to_numpy(), "_c": cdf["_c"].iloc[:0].to_numpy(),
                                 "raw": np.zeros(0)})
        cdf = cdf.iloc[np.argsort(cdf["_c"].to_numpy(), kind="stable")]
        found = []
        for lo in range(0, len(qdf), block_rows):
            ours, top = qdf.iloc[lo: lo + block_rows], (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
            for start in range(0, len(cdf), block_rows):
                scores = _products(ours, cdf.iloc[start: start + block_rows], True, columns)
                kk = min(k, scores.shape[1])
                # Everything at or above each row's k-th largest score joins the best so far.
                threshold = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
                rows, cols = np.nonzero((scores >= threshold[:, None]) & (scores > 0))
                top = _best(*(np.concatenate(x) for x in zip(top, (rows, cols + start, scores[rows, cols]))), k)
            found.append((top[0] + lo, *top[1:]))
        rows, cols, vals = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"_q": qdf["_q"].to_numpy()[rows], "_c": cdf["_c"].to_numpy()[cols], "raw": vals})

    per_block = _meetings(queries, candidates, query_id, cand_id, vec, at, QUERY_BLOCK_ROWS, CAND_BLOCK_ROWS, QUERY_BLOCKS).applyInPandas(
        best, f"_q {q_type}, _c {c_type}, raw double")
    w = Window.partitionBy("_q").orderBy(F.col("raw").desc(), F.col("_c").asc())
    ranked = per_block.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
    return ranked.select(F.col("_q").alias(query_id), "rank", F.col("_c").alias(cand_id), "raw")


def scaled_top_k(queries: DataFrame, candidates: DataFrame, k: int, query_id: str, cand_id: str,
                 out_id: str | None = None) -> DataFrame:
    """``top_k_dot`` plus score = 5 (x - lo + 1) / (hi - lo + 1) over each query's k raw values."""
    top = top_k_dot(queries, candidates, k, query_id, cand_id)
    if out_id and out_id != cand_id:
        top = top.withColumnRenamed(cand_id, out_id)
    w = Window.partitionBy(query_id)
    return top.withColumn("score", scale_into_five(F.col("raw"), F.min("raw").over(w), F.max("raw").over(w)))


def hits_at_k(held_out: DataFrame, retrieved: DataFrame, owner: str, item: str,
              ks: Sequence[int] = (1, 5, 10, 50, 100)) -> DataFrame:
    """(k, accuracy, n): share of held-out (owner, item) rows whose item ranks within k."""
    found = held_out.join(retrieved.select(owner, F.col(item), "rank"), [owner, item], "left")
    aggs = [F.avg(F.coalesce((F.col("rank") <= F.lit(k)).cast("double"), F.lit(0.0))).alias(f"a{k}") for k in ks]
    one = found.agg(F.count("*").alias("n"), *aggs)
    cells = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"a{k}").alias("accuracy")) for k in ks])
    return one.select(F.inline(cells), "n").select("k", "accuracy", "n")
