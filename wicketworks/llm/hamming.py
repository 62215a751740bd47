"""A multi-index Hamming join (Norouzi, Punjani and Fleet, 2012) over signatures of b-bit symbols.

A signature is split into m chunks. Two signatures that differ in fewer than m * (e + 1) symbols must, by the
pigeonhole principle, have a chunk with at most e differences. Each chunk is therefore indexed once for every
choice of e symbols to mask out, and every such pair collides in at least one bucket.

Similar signatures collide in most of their buckets. To shuffle and compare them only about once, buckets with the
same hub (their most central member) are merged into one neighbourhood.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wicketworks.functions.expressions import array, aliased_columns
from wicketworks.operators.lookups import attach, allow_skew_join
from wicketworks.operators.sieve import KeyFilter
from wicketworks.session import materialize_as_table

ENTRIES_PER_TASK = 1_000_000
MEMBERS_PER_TILE = 2048


@dataclass(frozen=True)
class SignatureLayout:
    """A signature is an array of `chunks` longs, each of which holds `chunk_symbols` symbols of `bits` bits."""

    chunks: int = 32
    chunk_symbols: int = 6
    bits: int = 10
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.chunk_symbols * self.bits > 62
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "a chunk must fit 62 bits and have more symbols than allowed errors"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def spread(self, symbol: int, skipped_positions: tuple[int, ...] = ()) -> int:
        """Return a chunk with `symbol` repeated at every position except `skipped_positions`."""
        return sum(
            symbol << (self.bits * position)
            for position in range(self.chunk_symbols)
            if position not in skipped_positions
        )


class HammingIndex:
    """Indexes materialized rows of `id` and `signature`. Only buckets with more than one member are kept.

    Pairs must also satisfy `condition`, which refers to non-id columns with the prefixes `one_` and `other_`.
    """

    def __init__(
        self, signatures: DataFrame, layout: SignatureLayout, condition: str = "true"
    ):
        self.signatures = allow_skew_join(signatures)
        self.condition = condition
        self.layout = layout
        masked_positions = combinations(
            range(layout.chunk_symbols), layout.chunk_errors
        )
        masks = [
            f"{layout.spread((1 << layout.bits) - 1, positions)}L"
            for positions in masked_positions
        ]
        n_partitions = (
            signatures.count() * layout.chunks * len(masks) // ENTRIES_PER_TASK + 1
        )
        entries = (
            signatures.select("id", "signature")
            .repartition(n_partitions)
            .selectExpr("id", "posexplode(signature) AS (chunk, symbols)")
            .selectExpr("*", f"explode({array(masks)}) AS mask")
            .selectExpr("xxhash64(chunk, mask, symbols & mask) AS bucket", "id")
        )
        shared_buckets = materialize_as_table(
            entries.groupBy("bucket")
            .agg(*aliased_columns(size="count(*)"))
            .filter("size > 1")
        )
        candidates = KeyFilter(shared_buckets.select("bucket")).candidates(entries)
        members = materialize_as_table(
            candidates.join(allow_skew_join(shared_buckets), "bucket")
        )

        # An id's centrality is the total size of its buckets, so near-duplicates cluster around their original.
        weighted_members = members.join(
            allow_skew_join(
                members.groupBy("id").agg(*aliased_columns(weight="sum(size)"))
            ),
            "id",
        )
        hubs = weighted_members.groupBy("bucket").agg(
            *aliased_columns(best="min(struct(-weight AS rank, id AS hub))")
        )
        hub_members = members.join(allow_skew_join(hubs), "bucket").select(
            "best.*", "id"
        )
        self.neighbours = materialize_as_table(hub_members.distinct())

    def pairs_with_hubs(self) -> DataFrame:
        """Return at most one pair (`one`, `other`) per id, matching it to its most central hub within the radius."""
        pairs = self.neighbours.filter("id <> hub").selectExpr(
            "id AS one", "hub AS other", "rank"
        )
        for end in ("one", "other"):
            pairs = attach(
                pairs, self.signatures, {end: "id"}, self._columns_of(end), "inner"
            )
        matches = pairs.filter(f"({self.condition}) AND {self._is_near()}")
        return matches.groupBy("one").agg(
            *aliased_columns(other="min(struct(rank, other)).other")
        )

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return every pair (`one`, `other`) within the radius, except those already in the same component.

        `roots` maps each `node` to its component's `root`; unlisted ids are their own root. A neighbourhood's largest
        component is never compared with itself, and large neighbourhoods are split into tiles across tasks.
        """
        labelled = attach(
            self.neighbours, allow_skew_join(roots), {"id": "node"}, {"root": "root"}
        )
        labelled = labelled.withColumn("root", coalesce("root", "id"))
        component_stats = aliased_columns(
            main="max(struct(count, root)).root", size="sum(count)", groups="count(*)"
        )
        multi_component_hubs = (
            labelled.groupBy("hub", "root")
            .count()
            .groupBy("hub")
            .agg(*component_stats)
            .filter("groups > 1")
        )
        members = materialize_as_table(
            labelled.join(allow_skew_join(multi_component_hubs), "hub")
        ).join(self.signatures, "id")

        def select_join_side(df: DataFrame, end: str, tile_sql: str) -> DataFrame:
            side_columns = {
                end: "id",
                f"{end}_root": "root",
                f"{end}_is_main": "root = main",
                **self._columns_of(end),
            }
            return df.select("hub", *aliased_columns(tile=tile_sql, **side_columns))

        n_tiles_sql = f"ceil(size / {MEMBERS_PER_TILE})"
        non_main_members = select_join_side(
            members.filter("root <> main"),
            "one",
            f"explode(sequence(0L, {n_tiles_sql} - 1))",
        )
        all_members = select_join_side(
            members, "other", f"pmod(xxhash64(id), {n_tiles_sql})"
        )
        pairs = non_main_members.join(all_members, ["hub", "tile"]).filter(
            f"(other_is_main OR one_root < other_root) AND ({self.condition}) AND {self._is_near()}"
        )
        return pairs.select(
            *aliased_columns(one="greatest(one, other)", other="least(one, other)")
        ).distinct()

    def _columns_of(self, end: str) -> dict[str, str]:
        return {
            f"{end}_{name}": name for name in self.signatures.columns if name != "id"
        }

    def _is_near(self) -> str:
        chunk_distances_sql = f"zip_with(one_signature, other_signature, (ours, theirs) -> {self._errors('ours', 'theirs')})"
        return f"aggregate({chunk_distances_sql}, 0, (distance, more) -> distance + more) <= {self.layout.radius}"

    def _errors(self, one: str, other: str) -> str:
        """Build SQL counting two chunks' differing symbols. Adding `low_mask` carries any set low bit to its symbol's top bit."""
        top_bit = 1 << (self.layout.bits - 1)
        low_mask = self.layout.spread(top_bit - 1)
        high_mask = self.layout.spread(top_bit)
        xor_sql = f"({one} ^ {other})"
        return f"bit_count(((({xor_sql} & {low_mask}L) + {low_mask}L) | {xor_sql}) & {high_mask}L)"
