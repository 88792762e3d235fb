"""tradelens: trading-performance analytics on Spark.

Turns broker deliveries, CSV exports and e-mailed account statements into
clean closed-trade tables, and computes daily profit and loss, equity curves,
drawdown, stop-out impact and activity regimes for one trader or many
accounts. Every step is a DataFrame transformation, so Catalyst plans the
whole job and the same code runs on a laptop or a large cluster.
"""
