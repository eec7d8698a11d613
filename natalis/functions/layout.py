"""Labels and fixed-width layout of the printed report."""

from natalis.functions.metrics import METRICS

# Column widths, headings and separator lines of the printed report.
CATEGORY_WIDTH = 80
METRIC_WIDTH = 10
METRIC_HEADINGS = (
    "Total",
    "Avg Age",
    "Min Age",
    "Max Age",
    "Avg Weight",
    "Min Weight",
    "Max Weight",
)
TITLE = "-" * 69 + "CONSOLIDATED BIRTH REPORT" + "-" * 70
SEPARATOR_LINE = "-" * 164 + " "
NO_TAG = "----"
TOTAL_CAPTION = "-" * 85

HEADINGS = " ".join(
    ["Year", "Category".ljust(CATEGORY_WIDTH)]
    + [heading.ljust(METRIC_WIDTH) for heading in METRIC_HEADINGS]
)
PAGE_HEADER = (SEPARATOR_LINE, TITLE, SEPARATOR_LINE, HEADINGS, SEPARATOR_LINE)

# Category label expression for each report section.
CATEGORIES = {
    "state": "concat('State: ', state)",
    "gender": "IF(gender = 'F', 'Gender: Female', 'Gender: Male')",
    "education": "concat('Education: ', mother_education_level)",
}


def padded(value: str, width: int) -> str:
    """Right-pad a value to ``width``. Nulls become blanks, and long values are never truncated."""
    text = f"coalesce(CAST({value} AS STRING), '')"
    return f"rpad({text}, greatest(length({text}), {width}))"


def caption(category: str, tag: str = f"'{NO_TAG}'") -> str:
    """Format the tag and category label that precede the metrics on a report line."""
    return f"concat({tag}, ' ', {padded(category, CATEGORY_WIDTH)})"


def metric_line(line_caption: str) -> str:
    """Format a caption followed by the seven metrics, with three extra spaces after ``births``."""
    births, *other_metrics = (padded(metric, METRIC_WIDTH) for metric in METRICS)
    return f"concat_ws(' ', {line_caption}, concat({births}, '   '), {', '.join(other_metrics)})"
