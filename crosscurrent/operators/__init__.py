"""DataFrame transformations, from raw quotes to fitted models.

Quotes are first reduced to one bar per series and day, with duplicates dropped before the shuffle.
Downstream, a series has at most one row per calendar day regardless of quote frequency, so it is
small enough for a single window partition, array or model fit.
"""
