"""Declared schemas for the text formats and stored tables.

Fields in a line schema are positional. Non-nullable fields must be present on every line; the
trailing nullable fields may be omitted.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def table_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def line_schema(required: int, **types: DataType) -> StructType:
    """Build a positional schema whose first ``required`` fields are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, nullable=position >= required)
            for position, (name, data_type) in enumerate(types.items())
        ]
    )


RESULT_FIELDS = {
    "season": INT,
    "dates": STRING,
    "champion": STRING,
    "score": STRING,
    "runner_up": STRING,
    "mvp": STRING,
}

RAW_LINE = line_schema(5, **RESULT_FIELDS)
CLEANED_LINE = line_schema(5, **RESULT_FIELDS, conference=STRING)

FINALS = table_schema(result_id=LONG, league_id=LONG, **RESULT_FIELDS)
RESULT_CORRECTIONS = table_schema(
    correction_id=LONG,
    result_id=LONG,
    batch_no=INT,
    issued_at=TIMESTAMP,
    withdrawn=BOOLEAN,
    league_id=LONG,
    **RESULT_FIELDS,
)
RESULT_LINES = table_schema(
    line_id=LONG, feed_id=LONG, batch_no=INT, sent_at=TIMESTAMP, line=STRING
)
RESULT_FILES = table_schema(file_id=LONG, file_name=STRING, content=BINARY)
TAGGED_LINES = table_schema(line_id=LONG, line=STRING)
COUNT_FILES = table_schema(file_id=LONG, run_id=LONG, file_name=STRING, content=STRING)
TEAM_ALIASES = table_schema(old_name=STRING, new_name=STRING)
CONFERENCE_MEMBERS = table_schema(team=STRING, conference=STRING, priority=INT)

TITLE_COUNTS = table_schema(champion=STRING, conference=STRING, titles=LONG)
