select *
from (
    values
        ('all', date '0001-01-01', date '9999-12-31'),
        ('fortnight', date '2025-01-06', date '2025-01-19'),
        ('before', date '2024-12-01', date '2024-12-07')
) as ranges (date_range, first_day, last_day)
