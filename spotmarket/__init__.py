"""spotmarket: wholesale electricity price and demand pipelines on Spark.

Bronze landing of monthly region files, typed silver intervals, daily
cost facts, data checks, market analyses and dispatch-stream jobs, all
as Spark DataFrame plans.
"""
