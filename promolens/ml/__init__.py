"""Response models: feature tables, a repeatable split, scaling, six classifiers,
a spend regressor and a side-by-side comparison, all on Spark MLlib or DataFrames."""
