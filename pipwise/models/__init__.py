"""Models fitted with Spark aggregations. Only bounded-size summaries are collected to the driver."""
