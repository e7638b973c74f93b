"""Sales tables are partitioned by `bought_month` (yyyyMM), since corrections affect recent months."""

from salesmart.storage.table import Partitioning

BY_MONTH_OF_DATE = Partitioning(
    "bought_month", "year(bought_date) * 100 + month(bought_date)"
)
BY_MONTH_OF_DATE_KEY = Partitioning("bought_month", "bought_date_key div 100")
