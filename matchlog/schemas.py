"""Schemas of the documents, events and tables that the library reads."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema of nullable fields from the schemas in ``parts``, followed by ``fields``."""
    field_types = {
        field.name: field.dataType for schema in parts for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``, in the order given."""
    return struct(**{name: schema[name].dataType for name in names})


PLAYER = struct(
    account_id=LONG,
    personaname=STRING,
    player_slot=INT,
    hero_id=INT,
    kills=INT,
    deaths=INT,
    assists=INT,
    gold_per_min=INT,
    xp_per_min=INT,
    hero_damage=INT,
    hero_healing=INT,
    tower_damage=INT,
    last_hits=INT,
    denies=INT,
    level=INT,
)

MATCH = struct(
    match_id=LONG,
    start_time=LONG,
    duration=INT,
    game_mode=INT,
    radiant_score=INT,
    dire_score=INT,
    radiant_win=BOOLEAN,
    players=ArrayType(PLAYER),
)

EVENT = struct(
    timestamp=TIMESTAMP,
    event_type=STRING,
    match_id=LONG,
    duration=INT,
    game_mode=INT,
    radiant_score=INT,
    dire_score=INT,
    radiant_win=BOOLEAN,
    account_id=LONG,
    player_name=STRING,
    player_slot=INT,
    team=STRING,
    result=STRING,
    hero_id=INT,
    hero_name=STRING,
    kills=INT,
    deaths=INT,
    assists=INT,
    kda=DOUBLE,
    gpm=INT,
    xpm=INT,
    hero_damage=INT,
    hero_healing=INT,
    tower_damage=INT,
    last_hits=INT,
    denies=INT,
    level=INT,
)
EVENT_COLUMNS = tuple(EVENT.names)

HERO_RUN_STATS = struct(
    timestamp=TIMESTAMP,
    hero_id=INT,
    hero_name=STRING,
    total_picks=LONG,
    total_wins=LONG,
    win_rate=DOUBLE,
    avg_kills=DOUBLE,
    avg_deaths=DOUBLE,
    avg_assists=DOUBLE,
    avg_kda=DOUBLE,
    avg_gpm=DOUBLE,
    avg_xpm=DOUBLE,
    avg_hero_damage=DOUBLE,
    avg_duration=DOUBLE,
)

# Input tables in the landing zone.
PLAYER_EVENTS = struct(struct(event_id=LONG, run_id=LONG), EVENT)
EVENT_LOG = struct(
    log_offset=LONG, log_partition=INT, appended_at=TIMESTAMP, key=BINARY, value=BINARY
)
MATCH_DOCUMENTS = struct(
    struct(fetch_id=LONG, run_id=LONG, fetched_at=TIMESTAMP), MATCH
)
MATCH_LISTINGS = struct(run_id=LONG, pos=INT, listed_at=TIMESTAMP, match_id=LONG)
MATCH_RESPONSES = struct(
    response_id=LONG,
    run_id=LONG,
    requested_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
MATCH_DRAFTS = struct(
    draft_id=LONG,
    match_id=LONG,
    game_mode=INT,
    radiant_win=BOOLEAN,
    actions=ArrayType(struct(is_pick=BOOLEAN, radiant=BOOLEAN, hero_id=INT)),
)
HERO_SNAPSHOTS = struct(snapshot_id=LONG, saved_at=TIMESTAMP, body=STRING)
HERO_LIST = struct(pos=LONG, id=INT, localized_name=STRING)

# Events are keyed by match and player slot; a later version replaces an earlier one.
EVENT_KEY = ("match_id", "player_slot")
# Sort key for log records; the record with the highest key is the latest.
LOG_ORDER = ("appended_at", "log_partition", "log_offset")
