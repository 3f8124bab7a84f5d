"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tidewell.functions.ids import (
    draw_number,
    is_uuid,
    normalise_uuid,
    time_uuid,
    uuid_time,
    uuid_version,
)
from tidewell.functions.keys import (
    crc32_partition,
    int32_key,
    key_hex,
    modulo_partition,
)
from tidewell.functions.text import (
    decode_utf8,
    field,
    fields,
    format_line,
    has_bad_utf8,
    render,
)

__all__ = [
    "crc32_partition",
    "decode_utf8",
    "draw_number",
    "field",
    "fields",
    "format_line",
    "has_bad_utf8",
    "int32_key",
    "is_uuid",
    "key_hex",
    "modulo_partition",
    "normalise_uuid",
    "render",
    "time_uuid",
    "uuid_time",
    "uuid_version",
]
