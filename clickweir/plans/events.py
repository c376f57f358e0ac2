"""Event type definitions and row filters shared by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
ACTIONS = {"views": VIEW, "carts": CART, "favs": FAVOURITE, "buys": BUY}


def is_behavior(*behaviors: str) -> Column:
    """Return whether a row's behaviour exactly matches one of ``behaviors``."""
    return F.col("behavior").isin(*behaviors)


def drop_nulls(events: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any of ``required_columns``, using filters that push down to the Parquet scan."""
    for name in required_columns:
        events = events.filter(F.col(name).isNotNull())
    return events


def filter_views(behavior: DataFrame, *required_columns: str) -> DataFrame:
    """Return page views with no nulls in ``required_columns``."""
    return drop_nulls(behavior.filter(is_behavior(VIEW)), *required_columns)


def filter_actions(behavior: DataFrame, *required_columns: str) -> DataFrame:
    """Return view, cart, favourite and purchase events with no nulls in ``required_columns``."""
    return drop_nulls(
        behavior.filter(is_behavior(*ACTIONS.values())), *required_columns
    )


def action_counts(*names: str) -> list[Column]:
    """Return count aggregates for the named actions, by default ``views``, ``carts``, ``favs`` and ``buys``."""
    return [
        F.count_if(is_behavior(ACTIONS[name])).alias(name) for name in names or ACTIONS
    ]
