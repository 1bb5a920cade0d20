"""casaflow: regional monthly housing series on Spark.

Wide home-value, rent and tier feeds become typed long raw tables, then
staging tables and marts (price-to-rent ratios, year-over-year growth), all
checked by a quality report; monthly deliveries of new and revised values are
merged in batch or as a stream; and a set of analyses (growth rankings,
summaries, gaps, momentum, drawdowns, forecasts) runs over the layers.
"""
