"""Exact top-k inner-product search by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from wicketworks.llm.batches import as_matrix
from wicketworks.session import materialize_as_table

# Scores beyond a long are held at these bounds, which leave a lower value free to mark an empty place.
HIGHEST_SCORE, LOWEST_SCORE = 2**63 - 1, 2 - 2**63
_NO_SCORE = LOWEST_SCORE - 1
# Doubles are much faster than integers, and exact while the terms of a sum stay well below 2**53 together.
_FLOAT64_EXACT_LIMIT = 2.0**52
_QUERIES_PER_SCAN = 64


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Stored rows of `vec_id` and `vector`, in which each component x of `embedding` is floor(scale * x).

    Rows take no part if they lack an id or a vector, or hold a null or non-finite component. A component beyond a
    long is held at the nearest long. Of rows that share an id, the least vector counts.
    """
    # NaN counts as greater than infinity.
    usable = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('infinity'))"
    )
    vector = expr(
        f"min(transform(embedding, x -> floor(double(x) * {scale}))) AS vector"
    )
    return materialize_as_table(
        usable.groupBy(expr("bigint(vec_id) AS vec_id")).agg(vector)
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Each query's `k` best rows, or all if there are fewer: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both inputs are as `quantise` returns them. A query never finds the row with its own id, ties go to the smaller
    vec_id, and a shorter vector is read as if it ended in zeros. Scores are exact from `LOWEST_SCORE` to
    `HIGHEST_SCORE`; any beyond count as the nearer of the two.

    Rows are hashed into shards and queries into blocks, and a task searches one shard for one block. It passes on
    only k rows per query, so neither a task nor a final group grows with the number of equal vectors.
    """
    shards = vectors.count() // shard_rows + 1
    blocks = queries.count() // block_rows + 1

    def tiled(
        rows: DataFrame, name: str, own: tuple[str, int], other: tuple[str, int]
    ) -> DataFrame:
        return rows.selectExpr(
            f"vec_id AS {name}_id",
            f"vector AS {name}",
            f"int(pmod(xxhash64(vec_id), {own[1]})) AS {own[0]}",
            f"explode(sequence(0, {other[1] - 1})) AS {other[0]}",
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k)

    rows = tiled(vectors, "row", ("shard", shards), ("block", blocks)).groupBy(
        "shard", "block"
    )
    asked = tiled(queries, "query", ("block", blocks), ("shard", shards)).groupBy(
        "shard", "block"
    )
    found = rows.cogroup(asked).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("row_id")
    rows, queries = as_matrix(shard["row"].combine_chunks()), as_matrix(
        block["query"].combine_chunks()
    )
    width = max(rows.shape[1], queries.shape[1], 1)
    rows, queries = (
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
        for matrix in (rows, queries)
    )
    lists = SortedLists(shard["row_id"].to_numpy(), rows)
    query_ids = block["query_id"].to_numpy()
    ids, scores = np.zeros((2, len(block), k), np.int64)
    for start in range(0, len(block), _QUERIES_PER_SCAN):
        some = slice(start, start + _QUERIES_PER_SCAN)
        ids[some], scores[some], _ = lists.search(query_ids[some], queries[some], k)
    found = scores > _NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(found)[0]],
            "vec_id": ids[found],
            "score": scores[found],
        }
    )


class SortedLists:
    """The rows of a shard, given by ascending id, sorted once by each dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0)
        self.values = np.take_along_axis(rows, self.order, axis=0).astype(np.float64)
        self.largest = np.abs(self.values).max(initial=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The ids and scores of each query's best k rows, and the number of rows that had to be scored.

        The lists are read in step, to doubling depths: from the top where a query's weight is positive, else from
        the bottom. Each row met is scored in full. No unseen row can score more than the values at the present
        depth would together, so a query is done once that bound falls short of its k-th score.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        unseen = np.ones(len(self.ids), bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            deeper = min(2 * depth + 1, len(self.ids))
            met = np.zeros_like(unseen)
            met[self.order[::-1][depth:deeper, (weights > 0).any(axis=0)]] = True
            met[self.order[depth:deeper, (weights <= 0).any(axis=0)]] = True
            new = np.flatnonzero(met & unseen)
            unseen[new], depth = False, deeper
            if len(new):
                more_ids, more_scores = self._best_among(
                    new, query_ids[active], weights, k
                )
                all_ids, all_scores = np.hstack([ids[active], more_ids]), np.hstack(
                    [scores[active], more_scores]
                )
                best = np.lexsort((all_ids, -all_scores))[:, :k]
                ids[active], scores[active] = (
                    np.take_along_axis(both, best, 1) for both in (all_ids, all_scores)
                )
            terms = weights * np.where(
                weights > 0, self.values[-depth], self.values[depth - 1]
            )
            # The margin covers rounding. A bound that equals the k-th score could still win the tie.
            bounds = terms.sum(axis=1) + np.abs(terms).sum(axis=1) * 2.0**-40
            active = active[
                (bounds >= scores[active, -1]) | (scores[active, -1] <= LOWEST_SCORE)
            ]
        return ids, scores, len(unseen) - int(unseen.sum())

    def _best_among(
        self, rows: np.ndarray, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        products = self._products(weights, self.rows[rows])
        products[query_ids[:, None] == self.ids[rows]] = _NO_SCORE
        ids, scores = np.zeros((2, len(weights), k), np.int64)
        for place in range(k):
            best = np.arange(len(weights)), products.argmax(axis=1)
            ids[:, place], scores[:, place] = self.ids[rows[best[1]]], products[best]
            products[best] = _NO_SCORE
        return ids, scores

    def _products(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each query's score for each row. Only the scores that doubles could round are redone in whole numbers."""
        ours = weights.astype(np.float64)
        theirs = rows.astype(np.float64).T
        if self.largest * np.abs(ours).sum(axis=1).max() < _FLOAT64_EXACT_LIMIT:
            return (ours @ theirs).astype(np.int64)
        is_large = np.abs(ours) @ np.abs(theirs) >= _FLOAT64_EXACT_LIMIT
        products = np.where(is_large, 0, ours @ theirs).astype(np.int64)
        for query in np.flatnonzero(is_large.any(axis=1)):
            exact = rows[is_large[query]].astype(object) @ weights[query].astype(object)
            products[query, is_large[query]] = exact.clip(LOWEST_SCORE, HIGHEST_SCORE)
        return products
