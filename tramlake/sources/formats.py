"""Read and write options for lossless round trips in each file format."""

import uuid

TEXT_FORMATS = ("csv", "json")
FILE_FORMATS = ("parquet", "orc", *TEXT_FORMATS)

TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# RFC 4180: use a header, double embedded quotes, and keep line breaks and surrounding whitespace.
CSV = {
    **TIMESTAMPS,
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**TIMESTAMPS, "ignoreNullFields": "false"},
    "csv": {**CSV, "lineSep": "\n"},
}

# In CSV, null is an empty field and an empty string is "". Spark's reader distinguishes them only
# if `nullValue` does not occur in the data, so use a random sentinel that is never written.
# The line separator (LF or CRLF) is detected from the header. In a CRLF file, a CRLF inside a value
# is read as LF.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**TIMESTAMPS, "mode": "FAILFAST", "allowSingleQuotes": "false"},
    "csv": {
        **CSV,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    },
}
