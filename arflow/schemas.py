"""Declared schemas of the source tables and of the masters the jobs maintain.

Sources are always read with these schemas, so nothing is inferred from the data.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)


_SIMPLE_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(20,2)": MONEY,
    "decimal(21,2)": T.DecimalType(21, 2),
    "decimal(30,2)": T.DecimalType(30, 2),
}


def ddl(text: str) -> T.StructType:
    """Build a StructType of nullable fields from a ``name type, name type`` column list."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", text.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_DDL: dict[str, str] = {
    "ledger_line": (
        "cmpcode string, doccode string, docnum string, doclinenum int, el1 string, el5 string, "
        "matchlevel int, statpay int, valuedoc decimal(20,2), valuehome decimal(20,2), "
        "valuedual decimal(20,2), ref1 string, ref2 string, ref3 string, ref4 string, ref5 string, "
        "ref6 string, descr string, moddate timestamp_ntz"
    ),
    "ledger_head": (
        "cmpcode string, doccode string, docnum string, docdate date, inpdate timestamp_ntz, "
        "curdoc string, status int"
    ),
    "ledger_payline": (
        "cmpcode string, doccode string, docnum string, doclinenum int, matchref bigint, "
        "moddate timestamp_ntz"
    ),
    "ledger_element": (
        "cmpcode string, code string, elmlevel int, name string, moddate timestamp_ntz, "
        "deldate timestamp_ntz, dateaccopened date, terms string, crref string, "
        "crlim decimal(20,2), crlimdate date, repcode1 string, elmstat string, statuser string, "
        "statmemo string, sic string, cragency string, cur string, paymentindex string"
    ),
    "ledger_address": (
        "cmpcode string, elmcode string, elmlevel int, catagory string, add1 string, add2 string, "
        "add3 string, add5 string, add6 string, country string, postcode string, lang string"
    ),
    "ledger_group": "cmpcode string, code string, grpcode string",
    "ledger_balance": (
        "cmpcode string, yr int, period int, balcode string, repbasis int, el1 string, el5 string, "
        "curcode string, full_value decimal(20,2)"
    ),
    "gql_client": (
        "client_number string, client_name string, client_address_line_1 string, "
        "client_address_line_2 string, client_address_line_3 string, client_city string, "
        "client_province string, client_country string, client_postal_code string, "
        "client_start_date int, payment_terms string, credit_lim_per_client bigint, "
        "salesforce_service_id string, corporate_code string, credit_limit_date int, "
        "prev_co_no string, sic_code string, primary_ccst string, cdn_name string, "
        "cdn_title string, us_name string, bond_sign_status string, inv_currency string, "
        "credit_code string, lang_cd string, parent_code string, remarks_1 string, remarks_2 string"
    ),
    "gql_account": (
        "client_number string, client_account string, client_name string, address_1 string, "
        "address_2 string, address_3 string, city string, province string, country string, "
        "post_code string, date_acct_open int, account_status string, account_type string, "
        "bond_type string, remitto_add string"
    ),
    "gql_revenue": "client_number string, roll_12_mth_rev decimal(20,2)",
    "month_end_calendar": (
        "year smallint, period tinyint, startdate date, cutoffdate date, closedate date, "
        "lastmod timestamp_ntz"
    ),
    "k84_line": "file_path string, file_modified timestamp_ntz, line_no int, line string",
}

SOURCE_SCHEMAS: dict[str, T.StructType] = {name: ddl(text) for name, text in SOURCE_DDL.items()}

ITEM_DDL = (
    "cmpcode string, custid string, doctype string, docsubtype string, docnum bigint, "
    "sourcesys string, invoiceref string, glacct bigint, docdate date, postdate date, "
    "cleardate timestamp_ntz, docdesc string, xactref string, custref string, extref5 string, "
    "doccurr string, homecurr string, altcurr string, "
    "orgval_doc decimal(20,2), orgval_home decimal(20,2), orgval_alt decimal(20,2), "
    "orgval_norm decimal(20,2), openval_doc decimal(20,2), openval_home decimal(20,2), "
    "openval_alt decimal(20,2), openval_norm decimal(20,2), payval_doc decimal(20,2), "
    "payval_home decimal(20,2), payval_alt decimal(20,2), payval_norm decimal(20,2), "
    "k84acctdate date, duedate date"
)
ITEM_SCHEMA = ddl(ITEM_DDL)
ITEM_MASTER_SCHEMA = ddl(ITEM_DDL + ", lastmod timestamp_ntz")
ITEM_COLUMNS: list[str] = ITEM_SCHEMA.fieldNames()
ITEM_MASTER_COLUMNS: list[str] = ITEM_MASTER_SCHEMA.fieldNames()
ITEM_KEY: list[str] = ["docnum", "cmpcode", "doctype", "custid"]  # most distinctive first, which sorts faster

SETTLEMENT_DDL = (
    "cmpcode string, custid string, doctype string, docnum bigint, matchref bigint, "
    "paydate timestamp_ntz, doccurr string, payval_doc decimal(20,2)"
)
SETTLEMENT_SCHEMA = ddl(SETTLEMENT_DDL)
SETTLEMENT_MASTER_SCHEMA = ddl(
    "cmpcode string, custid string, doctype string, docnum bigint, matchref bigint, "
    "paydate timestamp_ntz, payval_doc decimal(20,2), doccurr string, lastmod timestamp_ntz"
)
SETTLEMENT_MASTER_COLUMNS: list[str] = SETTLEMENT_MASTER_SCHEMA.fieldNames()
SETTLEMENT_KEY: list[str] = ["cmpcode", "custid", "doctype", "docnum", "matchref"]

CUSTOMER_DDL = (
    "custid string, name string, add1 string, add2 string, add3 string, city string, "
    "stateprov string, country string, postcode string, createdate date, terms tinyint, "
    "creditlim decimal(20,2), ttmrev decimal(20,2), sfid string, corpcode string, crlimdate date, "
    "acctstat string, accttype string, bondtype string, prevco string, sic string, cst string, "
    "csm string, msd string, sc string, waivertype string, invcurr string, creditcode string, "
    "language string, parent string, remitto tinyint, remarks1 string, remarks2 string"
)
CUSTOMER_SCHEMA = ddl(CUSTOMER_DDL)
CUSTOMER_COLUMNS: list[str] = CUSTOMER_SCHEMA.fieldNames()
CUSTOMER_ATTRIBUTES: list[str] = CUSTOMER_COLUMNS[1:]
CUSTOMER_MASTER_SCHEMA = ddl(CUSTOMER_DDL + ", lastaract timestamp_ntz, lastmod timestamp_ntz")
CUSTOMER_MASTER_COLUMNS: list[str] = CUSTOMER_MASTER_SCHEMA.fieldNames()
CUSTOMER_SNAPSHOT_SCHEMA = ddl(CUSTOMER_DDL + ", laststate string")

STATEMENT_MASTER_SCHEMA = ddl(
    "xactid string, rptdate timestamp_ntz, acctdate timestamp_ntz, secid int, lastmod timestamp_ntz"
)
STATEMENT_MASTER_COLUMNS: list[str] = STATEMENT_MASTER_SCHEMA.fieldNames()
STATEMENT_KEY: list[str] = ["secid", "xactid"]

HIERARCHY_ERROR_SCHEMA = ddl(
    "custid string, h1 string, h2 string, h3 string, h4 string, h5 string"
)
HIERARCHY_SCHEMA = ddl("custid string, l1 string, l2 string, l3 string, l4 string, l5 string")
WATERMARK_SCHEMA = ddl("feed string, high_water timestamp_ntz")
