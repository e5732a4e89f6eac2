"""Made-up history rows for tests (all values invented)."""

from datetime import date, datetime

from shelfcut.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

BASE = dict(
    key="1-10-101-1-1-1", run_date=date(2016, 5, 1), loaded_at=datetime(2016, 5, 1, 6, 0), org="SOLANO",
    h1=1, h2=10, h3=101, h4=1, h5=1, store=1, h1_desc="Apparel", h2_desc="Div Apparel", h3_desc="Tops",
    h4_desc="Knits", plan_name="PLAN-A", store_grp="North", season_cd="F", reg_price=20.0, disc=0.2, cost=8.0,
    on_hand=50.0, initial_buy=80.0, predicted_sale=5.0, std_revenue=300.0, initial_pe=-1.5, seasonality=1.0,
    ptd_ratio=0.95, sub=0.1, sal_value=1.0, clearance_flag_final=0, egp_flag=0, md_count=2,
    md_week="M1_w30M2_w32Mx_w34", high_disc_fact="hd15x1.00hd20x0.98", h_dow_fac="dow31F1.2",
    oh_breakage="OH0B0.5OH1B0.7", fwk_extra_percent_off="", fwk_extra_pc_off_adj="", fwk_extra_pc_off="",
    sign_factor=1.0, circular=1.0, wow_decline=1.0,
)


def history(spark, rows):
    full = []
    for r in rows:
        d = dict(BASE)
        d.update(r)
        full.append(tuple(d[c] for c in HISTORY_COLUMNS))
    return spark.createDataFrame(full, HISTORY_SCHEMA)
