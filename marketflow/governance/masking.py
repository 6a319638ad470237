"""Masking policies and the tags that bind them to lake columns.

Masks are applied as a projection at read time, so filters, joins and aggregates operate only on
masked values and the stored data is unchanged.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline_outer, lit, struct

from marketflow.schemas import LAKE_MARKETS, LAKE_TRADES, TableSpec

ADMIN_ROLES = frozenset({"ACCOUNTADMIN", "DATA_ADMIN"})
TRUSTED_ROLES = ADMIN_ROLES | {"ANALYST"}
RAW_RECORD_COLUMN = "record_metadata"


@dataclass(frozen=True)
class MaskingPolicy:
    """Per-role masks for columns of `sql_type`, as SQL templates with {} for the column.

    The most privileged role takes precedence: `clear_for` (unmasked), then `reduced_for`
    (partially masked), then `otherwise` (the default mask).
    """

    name: str
    sql_type: str
    clear_for: frozenset[str]
    otherwise: str
    reduced_for: Mapping[str, str] = field(default_factory=dict)

    def mask(self, column: str, roles: Collection[str]) -> str | None:
        """Return the masking expression for `column`, or None if `roles` have unmasked access."""
        role_set = {roles} if isinstance(roles, str) else set(roles)
        if role_set & self.clear_for:
            return None
        partial_masks = (
            sql for role, sql in self.reduced_for.items() if role in role_set
        )
        return f"cast({next(partial_masks, self.otherwise).format(column)} AS {self.sql_type})"


PRICE_MASK = MaskingPolicy(
    "price_mask", "double", ADMIN_ROLES, "NULL", {"ANALYST": "round({}, 1)"}
)
VOLUME_MASK = MaskingPolicy("volume_mask", "double", TRUSTED_ROLES, "0")
TICKER_MASK = MaskingPolicy(
    "ticker_mask", "string", TRUSTED_ROLES, "'***RESTRICTED***'"
)
TRADE_ID_MASK = MaskingPolicy("trade_id_mask", "string", ADMIN_ROLES, "sha2({}, 256)")


class PolicyBinding(NamedTuple):
    """A column's masking policy and how it is bound: directly, by column tag or by table tag."""

    policy: MaskingPolicy
    origin: str
    tag: str | None


@dataclass(frozen=True)
class Governance:
    """Masking policies bound to tags and columns. Columns are keyed by (table, column)."""

    tag_policies: Mapping[str, MaskingPolicy]
    table_tags: Mapping[str, str]
    column_tags: Mapping[tuple[str, str], str]
    column_policies: Mapping[tuple[str, str], MaskingPolicy]

    def with_policy(self, policy: MaskingPolicy, *columns: tuple[str, str]) -> Self:
        """Return a copy with `policy` bound directly to `columns`."""
        merged_policies = {**self.column_policies, **dict.fromkeys(columns, policy)}
        return replace(self, column_policies=merged_policies)

    def coverage(self, table: str, column: str, sql_type: str) -> PolicyBinding | None:
        """Return the most specific binding whose policy matches the column type, if any."""
        column_tag = self.column_tags.get((table, column))
        table_tag = self.table_tags.get(table)
        for policy, origin, tag in (
            (self.column_policies.get((table, column)), "column", None),
            (self.tag_policies.get(column_tag), "column_tag", column_tag),
            (self.tag_policies.get(table_tag), "table_tag", table_tag),
        ):
            if policy and policy.sql_type == sql_type:
                return PolicyBinding(policy, origin, tag)
        return None

    def mask(
        self, df: DataFrame, table: TableSpec, roles: Collection[str]
    ) -> DataFrame:
        """Apply the masking policies of `table` to `df` for the given roles."""
        return df.selectExpr(*self._projection(df, table, roles))

    def mask_for_each(
        self,
        df: DataFrame,
        table: TableSpec,
        readers: Mapping[str, Collection[str]],
        label_col: str,
    ) -> DataFrame:
        """Emit a masked copy of each row per reader, named in `label_col`, in a single scan."""
        masked_structs = [
            struct(
                lit(reader).alias(label_col),
                *map(expr, self._projection(df, table, roles)),
            )
            for reader, roles in readers.items()
        ]
        # Build the array in a projection so that masks shared between readers are evaluated once.
        return df.select(array(*masked_structs).alias("views")).select(
            inline_outer("views")
        )

    def masks(
        self, df: DataFrame, table: TableSpec, roles: Collection[str]
    ) -> dict[str, str]:
        """Map each column that is masked for `roles` to its SQL masking expression."""
        masks = {}
        for column, sql_type in {**table.columns, **dict(df.dtypes)}.items():
            binding = self.coverage(table.name, column, sql_type)
            if binding and (mask := binding.policy.mask(column, roles)):
                masks[column] = mask
        if masks:
            # Null out the raw record, which would otherwise leak the unmasked values.
            masks[RAW_RECORD_COLUMN] = "string(NULL)"
        return masks

    def _projection(
        self, df: DataFrame, table: TableSpec, roles: Collection[str]
    ) -> list[str]:
        masks = self.masks(df, table, roles)
        return [f"{masks.get(column, column)} AS {column}" for column in df.columns]


LAKE_GOVERNANCE = Governance(
    tag_policies={"market_data": PRICE_MASK, "pii_data": TRADE_ID_MASK},
    table_tags={LAKE_MARKETS.name: "market_data", LAKE_TRADES.name: "market_data"},
    column_tags={(LAKE_TRADES.name, "trade_id"): "pii_data"},
    column_policies={
        (LAKE_MARKETS.name, "volume_fp"): VOLUME_MASK,
        (LAKE_MARKETS.name, "volume_24h_fp"): VOLUME_MASK,
        (LAKE_MARKETS.name, "open_interest_fp"): VOLUME_MASK,
    },
)

# Tickers are join keys, so masking them is opt-in.
GOVERNANCE_WITH_TICKER_MASK = LAKE_GOVERNANCE.with_policy(
    TICKER_MASK, (LAKE_MARKETS.name, "ticker"), (LAKE_TRADES.name, "ticker")
)
