"""Reports on the raw tables. Each takes a SparkSession and a data root and returns a DataFrame.

Unless a report states otherwise, null counts are treated as 0, undated games are excluded, the
latest version of each record is used, and rates are unrounded and null for a zero denominator.
"""
