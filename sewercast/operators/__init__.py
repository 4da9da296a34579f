"""Table operators over DataFrames: joins, filters, aggregates and windows
that rebuild the surveillance analysis county by county, all counties at once."""
