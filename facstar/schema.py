"""The facility registry preset: column names, element ids, labels and the star layout.

Everything here is data: the rest of the package takes these lists as arguments, so the
same operators can build a star from any table whose columns are described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 56 raw fields of a facility detail page, in page order, each with the id of the `div`
# that holds it on the page. The misspelt `onsite_pharmarcy` is the site's own spelling.
RAW_FIELDS: list[tuple[str, str]] = [
    ("facility_code", "unique_id"),
    ("state_unique_id", "state_unique_id"),
    ("registration_no", "registration_no"),
    ("facility_name", "facility_name"),
    ("alternate_name", "alt_facility_name"),
    ("start_date", "start_date"),
    ("ownership", "ownership"),
    ("ownership_type", "ownership_type"),
    ("facility_level", "facility_level"),
    ("facility_level_option", "facility_level_option"),
    ("days_of_operation", "operational_days"),
    ("hours_of_operation", "operational_hours"),
    ("state", "state"),
    ("lga", "lga"),
    ("ward", "ward"),
    ("physical_location", "physical_location"),
    ("postal_address", "postal_address"),
    ("longitude", "longitude"),
    ("latitude", "latitude"),
    ("phone_number", "phone_number"),
    ("alternate_number", "alternate_number"),
    ("email_address", "email_address"),
    ("website", "website"),
    ("operation_status", "operation_status"),
    ("registration_status", "registration_status"),
    ("license_status", "license_status"),
    ("out_patient_services", "outpatient"),
    ("in_patient_services", "inpatient"),
    ("medical_services", "medical"),
    ("surgical_services", "surgical"),
    ("og_services", "gyn"),
    ("pediatrics_services", "pediatrics"),
    ("dental_services", "dental"),
    ("sc_services", "specialservice"),
    ("total_number_of_beds", "beds"),
    ("onsite_laboratory", "onsite_laboratory"),
    ("onsite_imaging", "onsite_imaging"),
    ("onsite_pharmacy", "onsite_pharmarcy"),
    ("mortuary_services", "mortuary_services"),
    ("ambulance_services", "ambulance_services"),
    ("number_of_doctors", "doctors"),
    ("number_of_pharmacists", "pharmacists"),
    ("number_of_pt", "pharmacy_technicians"),
    ("number_of_dentists", "dentist"),
    ("number_of_dt", "dental_technicians"),
    ("number_of_nurses", "nurses"),
    ("number_of_midwifes", "midwifes"),
    ("number_of_nm", "nurse_midwife"),
    ("number_of_lt", "lab_technicians"),
    ("number_of_ls", "lab_scientists"),
    ("number_of_himo", "him_officers"),
    ("number_of_cho", "community_health_officer"),
    ("number_of_chew", "community_extension_workers"),
    ("number_of_jchew", "jun_community_extension_worker"),
    ("number_of_eho", "env_health_officers"),
    ("number_of_ha", "attendants"),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
ELEMENT_IDS: dict[str, str] = dict(RAW_FIELDS)
RUN_COLUMN = "scraped_at"

# Service list columns and the category label each one carries in the service map.
# "Obsterics and Gynecology" is spelt as the registry spells it.
SERVICE_LABELS: list[tuple[str, str]] = [
    ("medical_services", "Medical"),
    ("surgical_services", "Surgical"),
    ("og_services", "Obsterics and Gynecology"),
    ("pediatrics_services", "Pediatrics"),
    ("dental_services", "Dental"),
    ("sc_services", "Specific Clinical"),
]
SERVICE_COLUMNS: list[str] = [c for c, _ in SERVICE_LABELS]
DAYS_COLUMN = "days_of_operation"
MULTI_VALUED_COLUMNS: list[str] = [DAYS_COLUMN, *SERVICE_COLUMNS]

STAFF_COLUMNS: list[str] = RAW_COLUMNS[RAW_COLUMNS.index("number_of_doctors"):]
BEDS_COLUMN = "total_number_of_beds"
COUNT_COLUMNS: list[str] = [BEDS_COLUMN, *STAFF_COLUMNS]
MEASURE_COLUMNS: list[str] = COUNT_COLUMNS

# Columns typed after cleaning; every other scalar stays text.
INT_COLUMNS: list[str] = ["state_unique_id", *COUNT_COLUMNS]
DOUBLE_COLUMNS: list[str] = ["longitude", "latitude"]
TIMESTAMP_COLUMNS: list[str] = ["start_date"]

SCALAR_COLUMNS: list[str] = [c for c in RAW_COLUMNS if c not in MULTI_VALUED_COLUMNS]

# Junk placeholders the site prints instead of a value.
SENTINEL_VALUES: list[str] = ["LAGOS", "+23401"]
SENTINEL_COLUMNS: list[str] = ["state_unique_id", "postal_address"]

WEEKDAYS: list[str] = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def cleaned_type(column: str) -> T.DataType:
    if column in MULTI_VALUED_COLUMNS:
        return T.ArrayType(T.StringType())
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in DOUBLE_COLUMNS:
        return T.DoubleType()
    if column in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    return T.StringType()


RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField(RUN_COLUMN, T.TimestampType())]
)


@dataclass(frozen=True)
class Dimension:
    """One dimension of a star: its stored name, key column, ranking tuple and stored layout."""

    table: str
    key: str
    natural_key: tuple[str, ...]
    stored_columns: tuple[str, ...]
    # True when the natural key's columns exist on every raw record, so the key can be
    # assigned before the multi-valued columns are exploded.
    record_level: bool = True


FLAG_COLUMNS: tuple[str, ...] = (
    "out_patient_services", "in_patient_services", "onsite_laboratory", "onsite_imaging",
    "onsite_pharmacy", "mortuary_services", "ambulance_services",
)

INSTITUTION = Dimension(
    "dimInstitutions", "institution_key",
    ("facility_code", "facility_name", "registration_no", "alternate_name", "start_date",
     "ownership", "ownership_type", "facility_level", "facility_level_option",
     "hours_of_operation", "operation_status", "registration_status", "license_status"),
    ("facility_name", "facility_code", "registration_no", "alternate_name", "start_date",
     "ownership", "ownership_type", "facility_level", "facility_level_option",
     "hours_of_operation", "operation_status", "registration_status", "license_status"),
)
LOCATION = Dimension(
    "dimLocation", "loc_key",
    ("state", "state_unique_id", "lga", "ward", "physical_location", "postal_address",
     "longitude", "latitude"),
    ("state", "state_unique_id", "lga", "ward", "physical_location", "postal_address",
     "longitude", "latitude"),
)
CONTACTS = Dimension(
    "dimContacts", "contacts_key",
    ("phone_number", "alternate_number", "email_address", "website"),
    ("phone_number", "alternate_number", "email_address", "website"),
)
OPERATIONAL_DAY = Dimension("dimOperationalDay", "DO_key", ("day",), ("day",), record_level=False)
COMMON_SERVICES = Dimension("dimCommonServices", "CS_key", FLAG_COLUMNS, FLAG_COLUMNS)
SPECIALIZED_SERVICES = Dimension(
    "dimSpecializedServices", "SS_key", ("service_name",), ("service_name", "Service_Type"),
    record_level=False,
)

DIMENSIONS: list[Dimension] = [
    INSTITUTION, LOCATION, CONTACTS, OPERATIONAL_DAY, COMMON_SERVICES, SPECIALIZED_SERVICES,
]
KEY_COLUMNS: list[str] = [d.key for d in DIMENSIONS]
FACT_TABLE = "factPersonnel"
FACT_COLUMNS: list[str] = [*KEY_COLUMNS, *MEASURE_COLUMNS]
DOCTORS_TABLE = "doctors"

FLAT_COLUMNS: list[str] = [*SCALAR_COLUMNS, "day", "service_type", "service_name"]
KEYED_COLUMNS: list[str] = [*FLAT_COLUMNS, *KEY_COLUMNS]

STORED_TABLES: list[str] = [FACT_TABLE, *[d.table for d in DIMENSIONS], DOCTORS_TABLE]

# The entity-relationship model's names for the seven star tables. Columns correspond by
# position to the stored columns (fact: keys then measures; a dimension: key then its
# stored columns).
MODEL_TABLES: list[tuple[str, str, list[str]]] = [
    ("factPersonnel", "fact_personnel", [
        "Facility_Key", "Loc_Key", "Contacts_Key", "DO_Key", "CS_Key", "SS_Key",
        "Total_number_of_Beds", "Number_of_Doctors", "Number_of_Pharmacists", "Number_of_PT",
        "Number_of_Dentists", "Number_of_DT", "Number_of_Nurses", "Number_of_Midwifes",
        "Number_of_N/M", "Number_of_LT", "Number_of_LS", "HIM_Officers", "Number_of_CHO",
        "Number_of_CHEW", "Number_of_JCHEW", "Number_of_EHO", "Number_of_HA",
    ]),
    ("dimInstitutions", "dim_institutions", [
        "Facility_Key", "Facility_Name", "Facility_Code", "Registration_No", "Alternate_Name",
        "Start_Date", "Ownership", "Ownership_Type", "Facility_Level", "Facility_Level_Option",
        "Hours_of_Operation", "Operational_Status", "Registration_Status", "License_Status",
    ]),
    ("dimLocation", "dim_location", [
        "Loc_Key", "State", "State_Unique_ID", "LGA", "Ward", "Physical_Location",
        "Postal_Address", "Longitude", "Latitude",
    ]),
    ("dimContacts", "dim_contacts", [
        "Contacts_Key", "Phone_Number", "Alternate_Number", "Email_Address", "Website",
    ]),
    ("dimOperationalDay", "dim_days_of_operation", ["DO_Key", "Days"]),
    ("dimCommonServices", "dim_common_services", [
        "CS_Key", "Out_Patient_Services", "In_Patient_Services", "Onsite_Laboratory",
        "Onsite_Imaging", "Onsite_Pharmacy", "Mortuary_Services", "Ambulance_Services",
    ]),
    ("dimSpecializedServices", "dim_specialized_services", [
        "SS_Key", "Service_Name", "Service_Type",
    ]),
]


def stored_columns(table: str) -> list[str]:
    """Column order of a stored star table."""
    if table == FACT_TABLE:
        return list(FACT_COLUMNS)
    if table == DOCTORS_TABLE:
        return list(KEYED_COLUMNS)
    for d in DIMENSIONS:
        if d.table == table:
            return [d.key, *d.stored_columns]
    raise KeyError(table)
