"""Schema definitions for the source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    `area` is the column that identifies a row's district: either the district code or `admd_cd`,
    which is prefixed with it. `day` is the date column. The remaining fields define the layout in
    the store. Files are sorted by `cluster_by`, which enables data skipping for filters on those
    columns, and a join on `bucket_by` does not shuffle the table.
    """

    name: str
    ddl: str
    area: str | None = None
    day: str | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    cluster_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(maxsplit=1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order, cast to their declared types."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls_df = spark.range(1).selectExpr(
            *(f"NULL AS `{name}`" for name in self.columns)
        )
        return self.conform(nulls_df).filter("false")


GRID_CELLS = Table(
    "grid_cells",
    "grid_id string, mtr_no string, admd_cd string, row_no smallint, clm_no smallint,"
    " cctv_co int, cnt_x_crd double, cnt_y_crd double, cnt_la double, cnt_lo double",
    area="admd_cd",
)
POLICE_REPORTS = Table(
    "police_reports",
    "rcp_no bigint, rcp_de string, rcp_tm string, mtr_no string, admd_cd string, gu_cd string,"
    " incd_emr_cd string, incd_ass_nm string, ass_cl_nm string, load_ts timestamp_ntz",
    area="gu_cd",
    day="rcp_de",
)
WEATHER_FORECASTS = Table(
    "weather_forecasts",
    "frcst_de string, frcst_time string, frcst_dta_ty string, admd_cd string,"
    " frcst_value double, stdr_de string, stdr_time string",
    area="admd_cd",
    day="frcst_de",
)
WEATHER_BACKUP = Table(
    "weather_backup",
    "stdr_de string, tmzn string, admd_cd string, hd_val double, tmp_val double",
    area="admd_cd",
    day="stdr_de",
)
FLOATING_POP = Table(
    "floating_pop",
    "stdr_de string, stdr_tm string, grid_id string, gu_cd string, fpop_co double",
    area="gu_cd",
    day="stdr_de",
)
WOMEN_POP = Table(
    "women_pop",
    "stdr_de string, stdr_tm string, grid_id string, gu_cd string, pcel_tmzn_fml_co double",
    area="gu_cd",
    day="stdr_de",
)
BUS_STOPS = Table("bus_stops", "sttn_id string, crdnt_xaxs double, crdnt_yaxs double")
LAND_LOTS = Table(
    "land_lots", "admd_cd string, sgg_cd string, spfc1 string", area="sgg_cd"
)
# A station can serve two districts, so the station tables are never filtered by district.
STATION_AREAS = Table(
    "station_areas", "admd_cd string, plbx_nm string, ptr_vhcl_co smallint"
)
POLICE_STATIONS = Table(
    "police_stations", "plbx_nm string, gu_cd string, la double, lo double"
)
SAFETY_MART = Table(
    "safety_mart",
    "stdr_de string, stdr_tm string, grid_id string, admd_cd string, gu_cd string,"
    " safe_idex double",
    area="gu_cd",
    day="stdr_de",
    partition_by=("stdr_de", "gu_cd"),
)
LABELLED_HOURS = Table(
    "labelled_hours",
    "stdr_de string, stdr_tm int, grid_id string, admd_cd string, hazard_score double,"
    " atp_val double, hd_val double, day_nm int, weak_score double",
    area="admd_cd",
    day="stdr_de",
)

SOURCE_TABLES = (
    GRID_CELLS,
    POLICE_REPORTS,
    WEATHER_FORECASTS,
    WEATHER_BACKUP,
    FLOATING_POP,
    WOMEN_POP,
    BUS_STOPS,
    LAND_LOTS,
    STATION_AREAS,
    POLICE_STATIONS,
    SAFETY_MART,
    LABELLED_HOURS,
)
