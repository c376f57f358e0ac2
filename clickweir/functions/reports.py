"""Formatting of human-readable monitoring reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.functions.times import format_utc

# The leaderboard template takes the window end and the formatted lines; line templates take rank, key and count.
LEADERBOARD_TEMPLATE = "时间：%s.0\n%s=====================\n"
ITEM_LINE_TEMPLATE = "Top%s: 商品ID=%s  访问量=%s\n"
PAGE_LINE_TEMPLATE = "Top:%s:  页面url=%s 访问量：%s\n"


def format_leaderboard(key_col: str, line_template: str) -> Column:
    """Return an aggregate expression that formats the top-N rows of one ``window_end`` as a text block."""
    line = F.format_string(line_template, "rank", key_col, "cnt").alias("line")
    lines = F.sort_array(F.collect_list(F.struct("rank", line)))["line"]
    return F.format_string(
        LEADERBOARD_TEMPLATE, format_utc("window_end"), F.array_join(lines, "")
    )
