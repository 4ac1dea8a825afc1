"""The data model: freight report fields, dimensions and table definitions.

A report describes one wagon or container on one waybill. Reports with the same ``SHIPMENT_KEY``
are versions of the same shipment, ordered by ``load_dttm``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
TONNES = DecimalType(10, 2)
TOTAL_TONNES = DecimalType(20, 2)


@dataclass(frozen=True)
class Field:
    """A business column with its source file header, data type and staging length limit."""

    name: str
    header: str
    type: DataType
    max_length: int | None = None


# Source file format: headers, types and length limits, in staging column order.
FIELDS = (
    Field("shipment_date", "Дата отправления", DATE),
    Field("wagon_number", "Номер вагона", BIGINT),
    Field("container_number", "Номер контейнера", TEXT),
    Field("document_number", "Номер документа", TEXT),
    Field("shipment_category", "Категория отправки", TEXT, 60),
    Field("cargo_class", "Класс груза", SMALLINT),
    Field("estimated_arrival_date", "Прогнозная дата прибытия", DATE),
    Field("tonnage_type", "Тоннажность", TEXT, 60),
    Field("arrival_date", "Дата прибытия", DATE),
    Field("release_date", "Дата раскредитования", DATE),
    Field("transport_type", "Вид перевозки", TEXT, 15),
    Field("cargo_code", "Код груза", BIGINT),
    Field("cargo_name", "Груз", TEXT),
    Field("departure_country", "Государство отправления", TEXT, 60),
    Field("departure_station_sng", "Станция отправления СНГ", TEXT, 60),
    Field("departure_station_sng_code", "Код станции отправления СНГ", BIGINT),
    Field("departure_region", "Область отправления", TEXT),
    Field("departure_railway", "Дорога отправления", TEXT, 10),
    Field("departure_station_rus", "Станция отправления РФ", TEXT, 60),
    Field("departure_station_rus_code", "Код станции отправления РФ", BIGINT),
    Field("sender", "Грузоотправитель", TEXT),
    Field("sender_okpo", "Грузоотправитель (ОКПО)", TEXT, 60),
    Field("destination_country", "Государство назначения", TEXT, 60),
    Field("destination_region", "Область назначения", TEXT),
    Field("destination_railway", "Дорога назначения", TEXT, 10),
    Field("destination_station_rus", "Станция назначения РФ", TEXT, 60),
    Field("destination_station_rus_code", "Код станции назначения РФ", BIGINT),
    Field("destination_station_sng", "Станция назначения СНГ", TEXT, 60),
    Field("destination_station_sng_code", "Код станции назначения СНГ", BIGINT),
    Field("receiver", "Грузополучатель", TEXT),
    Field("receiver_okpo", "Грузополучатель (ОКПО)", TEXT),
    Field("wagon_type_group", "Род вагона", TEXT, 60),
    Field("wagon_type", "Тип вагона", TEXT, 100),
    Field("payer", "Плательщик", TEXT),
    Field("wagon_owner", "Собственник", TEXT),
    Field("renter", "Арендатор", TEXT),
    Field("operator", "Оператор", TEXT),
    Field("wagon_km", "Вагоно-км", BIGINT),
    Field("volume", "Объем", TONNES),
    Field("tariff", "Тариф", BIGINT),
)

BUSINESS_COLUMNS = tuple(field.name for field in FIELDS)
DATE_COLUMNS = tuple(field.name for field in FIELDS if field.type == DATE)
LINEAGE_COLUMNS = ("load_dttm", "source_file_name")
SHIPMENT_KEY = (
    "shipment_date",
    "wagon_number",
    "container_number",
    "document_number",
    "volume",
    "tariff",
)
SHIPMENT_VERSION_KEY = (*SHIPMENT_KEY, "load_dttm")
SHIPMENT_DETAILS = (
    "shipment_date",
    "wagon_number",
    "container_number",
    "document_number",
    "shipment_category",
    "cargo_class",
    "estimated_arrival_date",
    "arrival_date",
    "release_date",
    "transport_type",
)
SHIPMENT_AMOUNTS = ("wagon_km", "volume", "tariff")
SHIPMENT_COLUMNS = SHIPMENT_DETAILS + SHIPMENT_AMOUNTS

# Maximum lengths in code points. Region columns are limited in the warehouse but not in staging.
STAGING_LIMITS = {field.name: field.max_length for field in FIELDS if field.max_length}
REGION_LIMITS = {"departure_region": 60, "destination_region": 60}
WAREHOUSE_LIMITS = STAGING_LIMITS | REGION_LIMITS

_METADATA_COLUMNS = {
    "id": (BIGINT, "Surrogate key; never changes once published"),
    "stg_id": (BIGINT, "Position of the row in the order of all its columns"),
    "cargo_id": (BIGINT, "Row of dim_cargo; null if the lookup missed"),
    "sender_id": (BIGINT, "Row of dim_sender; null if the lookup missed"),
    "wagon_id": (BIGINT, "Row of dim_wagon; null if the lookup missed"),
    "consignee_id": (BIGINT, "Row of dim_consignee; null if the lookup missed"),
    "load_dttm": (TIMESTAMP, "When the file was loaded; the version of the row"),
    "source_file_name": (TEXT, "Name of the delivered file"),
}
_SHARED_COLUMNS = {f.name: (f.type, f.header) for f in FIELDS} | _METADATA_COLUMNS


def build_schema(*shared_columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema of commented business and metadata columns, then table-specific columns."""
    schema = StructType()
    for name in shared_columns:
        data_type, comment = _SHARED_COLUMNS[name]
        schema.add(name, data_type, metadata={"comment": comment})
    for name, data_type in extra_columns.items():
        schema.add(name, data_type)
    return schema


def exclude_columns(columns: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return ``columns`` without the ``excluded`` names, preserving order."""
    return tuple(name for name in columns if name not in excluded)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table, optionally partitioned by calendar period of the ``split_by`` column.

    ``grain`` is the partition granularity and defaults to the warehouse setting.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    split_by: str | None = None
    grain: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.names)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A star schema dimension that stores the ``block`` columns once per business ``key``.

    Reports join to it on the lookup columns, which may differ from the key: ``required`` columns
    must be equal and non-null, while ``optional`` columns use null-safe equality.
    """

    name: str
    block: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def lookup(self) -> tuple[str, ...]:
        return self.required + self.optional

    @property
    def attributes(self) -> tuple[str, ...]:
        return exclude_columns(self.block, *self.key)

    @property
    def foreign_key(self) -> str:
        return f"{self.name}_id"

    @cached_property
    def table(self) -> Table:
        return Table(
            "star",
            f"dim_{self.name}",
            build_schema("id", *self.block, *LINEAGE_COLUMNS),
            self.key,
        )

    @cached_property
    def candidates(self) -> Table:
        return Table("staging", f"{self.name}_candidates", self.table.schema)


SENDER = Dimension(
    "sender",
    block=(
        "departure_station_sng_code",
        "departure_railway",
        "departure_country",
        "departure_station_sng",
        "departure_region",
        "departure_station_rus",
        "departure_station_rus_code",
        "sender",
        "sender_okpo",
        "payer",
    ),
    key=(
        "departure_country",
        "sender",
        "sender_okpo",
        "payer",
        "departure_station_rus",
        "departure_station_sng",
    ),
    required=(
        "departure_country",
        "departure_station_sng_code",
        "departure_station_rus_code",
        "sender_okpo",
        "payer",
    ),
    optional=("sender",),
)
WAGON = Dimension(
    "wagon",
    block=("wagon_type_group", "wagon_type", "wagon_owner", "renter", "operator"),
    key=("wagon_type", "wagon_owner", "renter", "operator"),
    optional=("wagon_type", "wagon_owner", "renter", "operator"),
)
CONSIGNEE = Dimension(
    "consignee",
    block=(
        "destination_country",
        "destination_region",
        "destination_railway",
        "destination_station_rus",
        "destination_station_rus_code",
        "destination_station_sng",
        "destination_station_sng_code",
        "receiver",
        "receiver_okpo",
    ),
    key=(
        "destination_country",
        "receiver",
        "receiver_okpo",
        "destination_station_rus",
        "destination_station_sng",
    ),
    required=(
        "destination_country",
        "destination_station_sng_code",
        "destination_station_rus_code",
        "receiver_okpo",
    ),
)
CARGO = Dimension(
    "cargo",
    block=("cargo_code", "cargo_name"),
    key=("cargo_code",),
    required=("cargo_code",),
)
DIMENSIONS = (SENDER, WAGON, CONSIGNEE, CARGO)
DIMENSION_COLUMNS = tuple(name for dimension in DIMENSIONS for name in dimension.block)
FOREIGN_KEYS = ("cargo_id", "sender_id", "wagon_id", "consignee_id")

SHEET_ROWS = Table(
    "staging",
    "sheet_rows",
    build_schema(
        row_id=BIGINT, source_file_name=TEXT, **dict.fromkeys(BUSINESS_COLUMNS, TEXT)
    ),
)
QUARANTINE = Table("staging", "quarantined_rows", SHEET_ROWS.schema)
BAD_CELLS = Table(
    "staging",
    "bad_cells",
    build_schema(
        row_id=BIGINT,
        column_name=TEXT,
        source_file_name=TEXT,
        raw_value=TEXT,
        reason=TEXT,
    ),
)
STAGING = Table(
    "staging", "staged_shipments", build_schema(*BUSINESS_COLUMNS, *LINEAGE_COLUMNS)
)
LOAD_BATCH = Table("staging", "deduplicated_batch", STAGING.schema)
DAILY_BATCHES = Table("staging", "daily_batches", STAGING.schema)
WITHDRAWN_REPORTS = Table("staging", "withdrawn_reports", STAGING.schema)
DISTINCT_REPORTS = Table(
    "staging", "distinct_reports", STAGING.schema, split_by="load_dttm", grain="day"
)
NUMBERED_REPORTS = Table(
    "staging", "numbered_reports", build_schema("stg_id", *STAGING.columns)
)

FACT = Table(
    "star",
    "fact_shipments",
    build_schema(
        "id", *SHIPMENT_DETAILS, *FOREIGN_KEYS, *SHIPMENT_AMOUNTS, *LINEAGE_COLUMNS
    ),
    SHIPMENT_KEY,
    split_by="shipment_date",
)
FACT_CHANGES = Table(
    "staging", "latest_fact_changes", build_schema(*exclude_columns(FACT.columns, "id"))
)
MART = Table(
    "mart",
    "shipment_mart",
    build_schema("id", *SHIPMENT_COLUMNS, "load_dttm", *DIMENSION_COLUMNS),
    SHIPMENT_KEY,
    split_by="shipment_date",
)

LOAD_LOG = Table(
    "audit",
    "load_log",
    build_schema(
        log_id=BIGINT,
        load_ts=TIMESTAMP,
        source_table=TEXT,
        target_table=TEXT,
        file_name=TEXT,
        rows_inserted=BIGINT,
        status=TEXT,
        error_message=TEXT,
    ),
)
PROCESSED_FILES = Table(
    "audit",
    "processed_files",
    build_schema(
        message_id=TEXT, filename=TEXT, file_size=BIGINT, processed_at=TIMESTAMP
    ),
)
FILE_OUTCOMES = Table(
    "audit",
    "file_outcomes",
    build_schema(
        file_path=TEXT,
        file_size=BIGINT,
        modified_at=TIMESTAMP,
        load_dttm=TIMESTAMP,
        staged_rows=BIGINT,
        error=TEXT,
        message_id=TEXT,
    ),
)
EXCLUDED_DELIVERIES = Table(
    "audit",
    "excluded_deliveries",
    build_schema(*LINEAGE_COLUMNS, reports=BIGINT, reason=TEXT),
)

DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
WAREHOUSE_TABLES = (*DIMENSION_TABLES, FACT, MART)
CORE_TABLES = (
    STAGING,
    LOAD_BATCH,
    *WAREHOUSE_TABLES,
    LOAD_LOG,
    PROCESSED_FILES,
    FILE_OUTCOMES,
)
