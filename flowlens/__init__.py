"""flowlens: bank-account cash-flow analytics and forecasting on Spark.

Transactions of many customers are cleaned, de-duplicated, enriched with
contract data, netted for internal transfers, split into a recurring
(deterministic) part and a residual, treated for outliers and forecast per
customer.  Every step is a DataFrame transformation partitioned by customer,
so one run serves one customer or millions.
"""

from flowlens.config import ForecastConfig

__all__ = ["ForecastConfig"]
