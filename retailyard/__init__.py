"""Analytics over an online shop's data on Spark: reports, views, searches,
integrity checks, bulk changes, assistant text jobs and streams."""
