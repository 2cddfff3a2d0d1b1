"""fizzledger: what home-made sparkling water really costs, as Spark jobs.

The package turns raw carbonation logs (pours, CO2 cylinder refills, syrup
purchases, bottled-water market prices, machines and board-game sessions)
into a costed event ledger and the reports built on it.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans each report as one
lazy query and the work is spread over the cluster by Spark's own shuffles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
