from datetime import date

from cuffline.quality.arrival import compute_arrival_lags
from cuffline.schema import VISITS
from tests.building import make_visit_form, make_raw_df
from tests.comparing import assert_same_rows


def test_recent_months_show_as_incomplete(spark):
    # Each month has ten visits, of which two arrive two months late. Extracts end in June 2024.
    def make_date(month_offset: int) -> str:
        return f"{2023 + month_offset // 12}{month_offset % 12 + 1:02}28"

    arrivals = [
        (month, month + 2 * (n < 2), n) for month in range(18) for n in range(10)
    ]
    forms = [
        make_visit_form(100 * m + n, "A", make_date(m), fecha_corte=make_date(cutoff))
        for m, cutoff, n in arrivals
        if cutoff < 18
    ]
    forms.append(make_visit_form(-1, "A", 19000101, fecha_corte=make_date(3)))
    lags_df = compute_arrival_lags(make_raw_df(spark, VISITS, forms))
    months = [date(1900, 1, 1), date(2023, 1, 1), date(2024, 5, 1)]
    assert_same_rows(
        lags_df.filter(lags_df.month_start.isin(months)).drop("months_late"),
        [
            (months[0], 1, "placeholder", None, None),
            (months[1], 8, "mature", 10.0, 0.8),
            (months[1], 2, "mature", 10.0, 1.0),
            (months[2], 8, "open", 10.0, 0.8),
        ],
    )
