"""Declared schemas for every boundary of the lake.

Inference changes results (partition values such as ``mes=01`` read back as
integers, missing columns silently appear), so every read passes a schema.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MARKET_INDEXES = StructType(
    [
        StructField("index_code", StringType()),
        StructField("index_name", StringType()),
        StructField("segment", StringType()),
        StructField("language", StringType()),
        StructField("page_size", IntegerType()),
        StructField("nominal_size", IntegerType()),
    ]
)

INGEST_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("fired_at", TimestampType()),
        StructField("index_code", StringType()),
        StructField("trigger_kind", StringType()),
        StructField("run_date_override", DateType()),
        StructField("ticker_limit", IntegerType()),
    ]
)

PORTFOLIO_PAGES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("snapshot_id", LongType()),
        StructField("run_id", LongType()),
        StructField("index_code", StringType()),
        StructField("page_number", IntegerType()),
        StructField("page_size", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

BAR_FEED = StructType(
    [
        StructField("symbol", StringType()),
        StructField("interval", StringType()),
        StructField("Datetime", TimestampType()),
        StructField("Close", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Open", DoubleType()),
        StructField("Volume", LongType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# One raw-zone file holds one ticker-day of hourly bars; the columns below are
# what a file stores, in the order the ingest writes them.
RAW_BAR = StructType(
    [
        StructField("Datetime", TimestampNTZType()),
        StructField("Close", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Open", DoubleType()),
        StructField("Volume", LongType()),
        StructField("__index_level_0__", LongType()),
    ]
)

# The raw zone as read file by file: every bar with the location of its file.
RAW_BARS = StructType(
    [StructField("file_path", StringType())]
    + RAW_BAR.fields
    + [StructField("written_at", TimestampType())]
)

OBJECT_EVENTS = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Columns a raw file must carry for the refine job; the index column is optional.
RAW_REQUIRED_COLUMNS = ("Datetime", "Close", "High", "Low", "Open", "Volume")

REFINED_DATA_COLUMNS = (
    "data_fechamento",
    "preco_abertura",
    "fechamento",
    "maxima",
    "minima",
    "volume_dia",
    "variacao_diaria",
)
REFINED_PARTITIONS = ("ano", "mes", "dia", "codigo_acao")

REFINED = StructType(
    [
        StructField("data_fechamento", TimestampNTZType()),
        StructField("preco_abertura", DoubleType()),
        StructField("fechamento", DoubleType()),
        StructField("maxima", DoubleType()),
        StructField("minima", DoubleType()),
        StructField("volume_dia", LongType()),
        StructField("variacao_diaria", DoubleType()),
        StructField("codigo_acao", StringType()),
        StructField("ano", IntegerType()),
        StructField("mes", StringType()),
        StructField("dia", StringType()),
    ]
)

# The refined zone as stored: data columns, then the four partition columns as
# strings in partition order, so '01' never reads back as 1.
REFINED_STORED = StructType(
    [f for f in REFINED.fields if f.name in REFINED_DATA_COLUMNS]
    + [StructField(name, StringType()) for name in REFINED_PARTITIONS]
)

# The refined zone with where its rows came from: the streamed file, the raw
# file and when that was written. Readers that declare REFINED_STORED do not see
# these columns, and rows written without them read as null here.
REFINED_TRACED = StructType(
    [f for f in REFINED_STORED.fields if f.name in REFINED_DATA_COLUMNS]
    + [
        StructField("ingest_file", StringType()),
        StructField("file_path", StringType()),
        StructField("written_at", TimestampType()),
    ]
    + [f for f in REFINED_STORED.fields if f.name in REFINED_PARTITIONS]
)

PAGE_RESULT = StructType(
    [
        StructField("cod", StringType()),
        StructField("asset", StringType()),
        StructField("type", StringType()),
        StructField("part", StringType()),
        StructField("theoricalQty", StringType()),
    ]
)

# Fields of a portfolio page body that the lake reads; other fields are ignored.
PAGE_BODY = StructType(
    [
        StructField(
            "page",
            StructType(
                [
                    StructField("pageNumber", IntegerType()),
                    StructField("pageSize", IntegerType()),
                    StructField("totalRecords", IntegerType()),
                    StructField("totalPages", IntegerType()),
                ]
            ),
        ),
        StructField("header", StructType([StructField("date", StringType())])),
        StructField("results", ArrayType(PAGE_RESULT)),
    ]
)

EVENT_BODY = StructType(
    [
        StructField(
            "Records",
            ArrayType(
                StructType(
                    [
                        StructField("eventTime", StringType()),
                        StructField("eventName", StringType()),
                        StructField(
                            "s3",
                            StructType(
                                [
                                    StructField(
                                        "bucket",
                                        StructType([StructField("name", StringType())]),
                                    ),
                                    StructField(
                                        "object",
                                        StructType(
                                            [
                                                StructField("key", StringType()),
                                                StructField("size", LongType()),
                                                StructField("sequencer", StringType()),
                                            ]
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

CSV_LOOKUP = StructType(
    [
        StructField("codigo_acao", StringType()),
        StructField("data_fechamento", TimestampNTZType()),
        StructField("fechamento", DoubleType()),
        StructField("variacao_diaria", DoubleType()),
    ]
)

