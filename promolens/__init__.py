"""promolens: offer-response analytics on Spark.

The library turns an offer catalogue, customer profiles and an offer event log
into cleaned dimension tables, a response fact table, segment reports, offer
attribution (validity windows, funnels, in-window and baseline spend) and
response models. Every job is a function from DataFrames (or a table folder)
to a DataFrame, so the plans stay lazy and Catalyst sees the whole query.
"""

DEFAULT_AS_OF = "2020-08-01"
