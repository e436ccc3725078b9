"""Raw tables stored in the session catalog, such as a Hive metastore, with one table per source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import ALL_DAYS, Days
from tillhouse.functions.times import to_iso_day
from tillhouse.sources import schemas
from tillhouse.sources.reader import Sources
from tillhouse.storage.table import SchemaMismatch, Table


@dataclass(frozen=True)
class SourcePart:
    """A catalog table that supplies the rows of one ``kind``, with the column renames to apply to it."""

    table: str
    kind: str
    renamed: Mapping[str, str] = field(default_factory=dict)


# The catalog tables unioned into each combined source, named as in the shop's database export.
SOURCE_PARTS = {
    schemas.ORDER_DETAIL_PROMO: (
        SourcePart("ods_order_detail_activity", "activity"),
        SourcePart("ods_order_detail_coupon", "coupon"),
    ),
    schemas.CART_FAVOR_INFO: (
        SourcePart("ods_cart_info", "cart"),
        SourcePart("ods_favor_info", "favor"),
    ),
    schemas.SKU_ATTR_VALUE: (
        SourcePart("ods_sku_attr_value", "attr"),
        SourcePart(
            "ods_sku_sale_attr_value",
            "sale_attr",
            {
                "sale_attr_id": "attr_id",
                "sale_attr_value_id": "value_id",
                "sale_attr_name": "attr_name",
                "sale_attr_value_name": "value_name",
            },
        ),
    ),
    schemas.BASE_INFO: (
        SourcePart("ods_base_dic", "base_dic", {"dic_name": "name"}),
        SourcePart("ods_base_region", "base_region", {"region_name": "name"}),
        SourcePart("ods_base_province", "base_province", {"region_id": "parent_id"}),
        SourcePart("ods_base_category1", "base_category1"),
        SourcePart(
            "ods_base_category2", "base_category2", {"category1_id": "parent_id"}
        ),
        SourcePart(
            "ods_base_category3", "base_category3", {"category2_id": "parent_id"}
        ),
        SourcePart("ods_base_trademark", "base_trademark", {"tm_name": "name"}),
        SourcePart("ods_spu_info", "spu_info", {"spu_name": "name"}),
        SourcePart(
            "ods_activity_info",
            "activity_info",
            {
                "activity_name": "name",
                "activity_type": "type_code",
                "activity_desc": "description",
            },
        ),
        SourcePart(
            "ods_activity_rule",
            "activity_rule",
            {"activity_id": "parent_id", "activity_type": "type_code"},
        ),
        SourcePart(
            "ods_coupon_info",
            "coupon_info",
            {
                "coupon_name": "name",
                "activity_id": "parent_id",
                "coupon_type": "type_code",
            },
        ),
        SourcePart("ods_promotion_pos", "promotion_pos"),
        SourcePart("ods_promotion_refer", "promotion_refer", {"refer_name": "name"}),
        SourcePart(
            "ods_date_info",
            "date_info",
            {"date_id": "calendar_date", "holiday_name": "name"},
        ),
    ),
}


class CatalogSources(Sources):
    """Raw tables in a catalog namespace, partitioned by ``ds`` in ``yyyyMMdd`` format.

    Columns are cast to their declared types, so IDs and timestamps may be stored as strings. Extra
    columns are ignored. ``table_names`` maps default table names to actual names where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_names: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self._namespace = namespace
        self._table_names = table_names or {}

    def check(self, table: Table) -> None:
        self._scan(table, ALL_DAYS)

    def _scan(self, table: Table, load_range: Days) -> DataFrame:
        if table in SOURCE_PARTS:
            df = union_by_name(
                *(self._part(table, part) for part in SOURCE_PARTS[table])
            )
        else:
            df = self._table(table.name)
        return (
            table.conform(df)
            .filter(load_range.holds(compact=True))
            .withColumn("ds", to_iso_day("ds"))
        )

    def _part(self, table: Table, part: SourcePart) -> DataFrame:
        df = self._table(part.table)
        if missing_cols := sorted(set(part.renamed) - set(df.columns)):
            raise SchemaMismatch(f"{part.table} lacks {', '.join(missing_cols)}")
        df = df.withColumnsRenamed(dict(part.renamed)).withColumn(
            "kind", F.lit(part.kind)
        )
        return df.select(
            *(
                F.col(name).cast(table.types[name])
                for name in df.columns
                if name in table.types
            )
        )

    def _table(self, default_name: str) -> DataFrame:
        qualified_name = (
            f"{self._namespace}.{self._table_names.get(default_name, default_name)}"
        )
        if not self.spark.catalog.tableExists(qualified_name):
            raise SchemaMismatch(f"there is no table {qualified_name}")
        return self.spark.table(qualified_name)
