"""Declared schemas of the applicant and loan-history tables, and their keys.

Each table's own key and, where it has one, its parent link: the
application tables own ``SK_ID_CURR``; bureau loans (``SK_ID_BUREAU``) and
earlier applications (``SK_ID_PREV``) belong to an applicant; monthly balance
rows belong to a bureau loan; cash, card and instalment rows to an earlier
application.
"""

from __future__ import annotations

_APPLICATION_COMMON = (
    "NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, "
    "AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, DAYS_BIRTH int, DAYS_EMPLOYED int, "
    "DAYS_REGISTRATION double, OWN_CAR_AGE double, FLAG_MOBIL int, FLAG_EMAIL int, OCCUPATION_TYPE string, "
    "REGION_RATING_CLIENT int, REGION_RATING_CLIENT_W_CITY int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, "
    "EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, APARTMENTS_MEDI double, "
    "OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, AMT_REQ_CREDIT_BUREAU_YEAR double"
)

SCHEMAS = {
    "application_train": "SK_ID_CURR long, TARGET int, " + _APPLICATION_COMMON,
    "application_test": "SK_ID_CURR long, " + _APPLICATION_COMMON,
    "bureau": (
        "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT int, "
        "CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, "
        "CNT_CREDIT_PROLONG int, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int, AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string",
    "previous_application": (
        "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, AMT_APPLICATION double, "
        "AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, "
        "HOUR_APPR_PROCESS_START int, FLAG_LAST_APPL_PER_CONTRACT string, RATE_DOWN_PAYMENT double, "
        "NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, DAYS_DECISION int, NAME_PAYMENT_TYPE string, "
        "CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, CHANNEL_TYPE string, "
        "SELLERPLACE_AREA int, CNT_PAYMENT double, NAME_YIELD_GROUP string, DAYS_FIRST_DUE double, "
        "DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, "
        "NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
    "credit_card_balance": (
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL int, "
        "AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, AMT_RECEIVABLE_PRINCIPAL double, "
        "AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT int, "
        "NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
    "installments_payments": (
        "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
}

COLUMNS_DESCRIPTION_SCHEMA = "Table string, Row string, Description string, Special string"

# table -> (own key, parent key column, parent tables)
LINKS = {
    "application_train": ("SK_ID_CURR", None, ()),
    "application_test": ("SK_ID_CURR", None, ()),
    "bureau": ("SK_ID_BUREAU", "SK_ID_CURR", ("application_train", "application_test")),
    "bureau_balance": ("SK_ID_BUREAU", "SK_ID_BUREAU", ("bureau",)),
    "previous_application": ("SK_ID_PREV", "SK_ID_CURR", ("application_train", "application_test")),
    "pos_cash_balance": ("SK_ID_PREV", "SK_ID_PREV", ("previous_application",)),
    "credit_card_balance": ("SK_ID_PREV", "SK_ID_PREV", ("previous_application",)),
    "installments_payments": ("SK_ID_PREV", "SK_ID_PREV", ("previous_application",)),
}
