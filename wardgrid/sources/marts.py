"""Output tables of the monthly and daily jobs. The safety cell mart is also a source table."""

from wardgrid.models.ensembles import TREE_COLUMNS
from wardgrid.models.linear import FIT_COLUMNS
from wardgrid.sources.tables import SAFETY_MART, Table


def _district_table(name: str, ddl: str, file_format: str = "parquet") -> Table:
    return Table(name, ddl, area="gu_cd", partition_by=("gu_cd",), format=file_format)


def _day_district_table(name: str, ddl: str) -> Table:
    return Table(
        name, ddl, area="gu_cd", day="stdr_de", partition_by=("stdr_de", "gu_cd")
    )


def _day_table(name: str, ddl: str) -> Table:
    return Table(name, ddl, area="gu_cd", day="stdr_de", partition_by=("stdr_de",))


TRAINING_SET = _district_table(
    "training_set",
    "stdr_de string, stdr_tm int, grid_id string, admd_cd string, gu_cd string,"
    " hazard_score double, atp_val double, hd_val double, day_nm int, weak_score double",
    "csv",
)
SAFETY_MODELS = _district_table(
    "safety_models", f"gu_cd string, target string, fold int, {TREE_COLUMNS}"
)
SAFETY_MODEL_SCORES = _district_table(
    "safety_model_scores",
    "gu_cd string, target string, family string, fold int, train_rows bigint, test_rows bigint,"
    " r2 double, chosen boolean",
)
SAFETY_FORWARD_ERRORS = _district_table(
    "safety_forward_errors",
    "gu_cd string, target string, row_cnt bigint, prediction_rmse double, baseline_rmse double",
)
LINEAR_MODELS = _district_table(
    "linear_models",
    f"gu_cd string, target string, row_cnt bigint, features array<string>, {FIT_COLUMNS}",
)
WOMEN_SCALERS = _district_table(
    "women_scalers",
    "gu_cd string, women_pop_mean_min double, women_pop_mean_max double,"
    " women_pop_max_min double, women_pop_max_max double,"
    " bus_stop_cnt_min double, bus_stop_cnt_max double, label_min double, label_max double",
)
WOMEN_MODELS = _district_table("women_models", f"gu_cd string, {TREE_COLUMNS}")
WOMEN_MODEL_SCORES = _district_table(
    "women_model_scores",
    "gu_cd string, train_rows bigint, test_rows bigint, r2 double, mse double, rmse double",
)
CAMERA_COUNTS = _district_table(
    "camera_counts", "grid_id string, gu_cd string, previous_cctv_co int, cctv_co int"
)

SAFETY_NEIGHBOURHOOD_MART = _day_district_table(
    "safety_neighbourhood_mart",
    "stdr_de string, stdr_tm string, admd_cd string, gu_cd string, safe_idex double",
)
SAFETY_DISTRICT_MART = _day_district_table(
    "safety_district_mart",
    "stdr_de string, stdr_tm string, gu_cd string, safe_idex double",
)
CAMERA_MART = _day_district_table(
    "camera_mart",
    "stdr_de string, stdr_tm string, grid_id string, admd_cd string, gu_cd string,"
    " unsafe_idex double, land_score double, report_score double, women_score double,"
    " cctv_score double, cctv_eff_idex double, need_cctv_co int",
)
CAMERA_NEIGHBOURHOOD_MART = _day_district_table(
    "camera_neighbourhood_mart",
    "stdr_de string, stdr_tm string, admd_cd string, gu_cd string, cctv_eff_idex double,"
    " need_cctv_co bigint",
)
CAMERA_DISTRICT_MART = _day_district_table(
    "camera_district_mart",
    "stdr_de string, stdr_tm string, gu_cd string, cctv_eff_idex double, need_cctv_co bigint",
)
PATROL_POST_MART = _day_district_table(
    "patrol_post_mart",
    "pst_sn bigint, stdr_de string, gu_cd string, admd_cd string, plbx_nm string,"
    " ptr_tmzn_cd int, grid_id string, lo double, la double, avrg_safe_idex double,"
    " ptr_vhcl_co int, bst_clsr_co int, ptr_pst_cd string",
)
MONITORING_HOUR_MART = _day_table(
    "monitoring_hour_mart",
    "stdr_de string, stdr_tm string, gu_cd string, admd_cd string, cctv_tmzn_cd string,"
    " mntr_rate double, cnc_mntr_tm_yn string",
)
MONITORING_RATE_MART = _day_table(
    "monitoring_rate_mart",
    "stdr_de string, gu_cd string, admd_cd string, cctv_tmzn_cd string, mntr_rate double",
)
REPORT_STATISTICS_MART = _day_table(
    "report_statistics_mart",
    "stdr_de string, stdr_tm string, admd_cd string, incd_ass_nm string, gu_cd string,"
    " ass_cl_nm string, dcr_co bigint",
)

# All marts that are published daily, in write order.
DAILY_MARTS = (
    SAFETY_MART,
    SAFETY_NEIGHBOURHOOD_MART,
    SAFETY_DISTRICT_MART,
    PATROL_POST_MART,
    CAMERA_MART,
    CAMERA_NEIGHBOURHOOD_MART,
    CAMERA_DISTRICT_MART,
    MONITORING_HOUR_MART,
    MONITORING_RATE_MART,
    REPORT_STATISTICS_MART,
)
