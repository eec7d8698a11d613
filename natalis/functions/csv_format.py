"""Parsing and quoting for the CSV dialect of the input files.

Fields are comma-delimited. Double quotes escape commas and are stripped, and a doubled quote inside
them is a literal quote. An unquoted empty field is null, while ``""`` is the empty string.
Backslashes are literal and whitespace is not trimmed. Spark's CSV reader accepts unclosed quotes
and treats mid-field quotes as literal text, so lines are parsed with these expressions instead.
"""

# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_FIELD_AND_COMMA = r'\G((?:[^,"]++|"[^"]*+")*+),'
_QUOTED_PART = r'"((?:[^"]++|"")*+)"'
_QUOTE = "'\"'"
_TWO_QUOTES = "'\"\"'"


def quote_count(text: str) -> str:
    return f"(octet_length({text}) - octet_length(replace({text}, {_QUOTE})))"


def split_line(line: str) -> str:
    """Split a line into field values. The result is null for a null line or an unclosed quote.

    A single ``transform`` unquotes all fields. Repeating that expression for all nine would make
    the generated method too large for the JVM to JIT-compile, and four times as slow.
    """
    fields = f"""CASE
        WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, ',')
        WHEN {quote_count(line)} % 2 = 0
            THEN regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA}', 1)
    END"""
    return f"transform({fields}, field -> {_unquote_field('field')})"


def _unquote_field(field: str) -> str:
    return f"""CASE
        WHEN contains({field}, {_QUOTE})
            THEN replace(regexp_replace({field}, r'{_QUOTED_PART}', '$1'), {_TWO_QUOTES}, {_QUOTE})
        WHEN {field} <> '' THEN {field}
    END"""


def quote_field(text: str) -> str:
    """Format a CSV field, quoting it only if it is empty or has a comma, quote or line break."""
    quoted = f"concat({_QUOTE}, replace({text}, {_QUOTE}, {_TWO_QUOTES}), {_QUOTE})"
    return rf"""IF({text} = '' OR {text} RLIKE r'[,"\r\n]', {quoted}, {text})"""
