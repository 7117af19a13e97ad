"""Business configuration: companies, accounts, status codes and decoding tables.

Every value here is a default that the jobs accept as an argument, so a deployment can
override it without touching the logic.
"""

from __future__ import annotations

import datetime as dt

# Companies in scope, each with its home and dual (alternate) currency.
COMPANY_CURRENCIES: dict[str, tuple[str, str]] = {
    "C165": ("CAD", "USD"),
    "C310": ("CAD", "USD"),
    "U125": ("USD", "CAD"),
}
COMPANIES: tuple[str, ...] = tuple(COMPANY_CURRENCIES)

# Receivable general-ledger accounts (CAD and USD receivables) and the match level of AR lines.
AR_ACCOUNTS: tuple[str, ...] = ("112111", "112121")
AR_MATCHLEVEL = 5

# Line payment status: open and paid.
STATPAY_OPEN = 84
STATPAY_PAID = 89

# Header status of a posted document.
STATUS_POSTED = 78

# Document codes excluded from receivables: dispersals and year-begin openings (prefix).
EXCLUDED_DOCCODE = "DISPERSE"
EXCLUDED_DOCCODE_PREFIX = "YB"

# Invoices are itemised per document; every other document code per document and customer.
INVOICE_DOCCODES: tuple[str, ...] = ("SALE-INV-CDN", "SALE-INV-USD")

# Document codes whose first receivable line carries the original amount (besides the 'AR ' prefix).
ORIGINAL_AMOUNT_DOCCODES: tuple[str, ...] = ("SALE-INV-CDN", "SALE-INV-USD", "K84 GST CDN")
ORIGINAL_AMOUNT_PREFIX = "AR "

# Currency groups a customer element can belong to; the group becomes the invoice currency.
CURRENCY_GROUPS: tuple[str, ...] = ("CAD", "USD", "USE")

# Source system of an invoice, by the first three characters of the customer element code.
SOURCE_SYSTEMS: dict[str, str] = {
    "CLO": "LOCUS",
    "CAL": "Alliance",
    "CSB": "SmartBorder",
    "CJN": "Jensen",
    "CAS": "AS400",
}
SOURCE_SYSTEM_UNKNOWN = "Unknown"
SOURCE_SYSTEM_LEDGER = "CODA"

# Element code prefix kept verbatim as the customer id.
VERBATIM_CODE_PREFIX = "CJN"
# Caption suffix that denotes the client itself.
CLIENT_CAPTION = "000"

# Credit reference -> terms code for the '00LL' terms value.
CREDIT_REF_TERMS: dict[str, int] = {
    "Direct Bond without DSL": 96,
    "Month End Settlement": 98,
    "Direct GST": 22,
    "Direct Bond": 22,
}
LINKED_TERMS_VALUE = "00LL"

# Credit reference -> bond type letter.
BOND_TYPES: dict[str, str] = {
    "Direct Bond without DSL": "I",
    "Direct GST": "G",
    "Self Clear": "C",
    "Open Terms": "B",
    "Direct Bond": "D",
    "Month End Settlement": "M",
}

# Element status -> account status code; ACTIVE decodes to NULL, other values pass through.
ACCOUNT_STATUS: dict[str, str | None] = {
    "ACTIVE": None,
    "CANCEL": "C",
    "CREDIT HOLD": "H",
}

# Due-date rules by customer terms code.
TERMS_CLOSE_OF_DOCDATE: tuple[int, ...] = (95, 96, 98)
TERMS_CLOSE_OF_STATEMENT: tuple[int, ...] = (22, 97, 99)
TERMS_NONE = -1
STATEMENT_FALLBACK_DAY = 28

# Customers whose lastmod equals this marker are dormant (loaded but never active).
DORMANT_MARKER = dt.datetime(2013, 12, 31, 0, 0, 0)

# Statement history starts here when the statement master is empty.
STATEMENT_EPOCH = dt.date(2014, 1, 1)
STATEMENT_HISTORY_MONTHS = 6

# Statement file layout: 1-based positions in the trimmed line.
STATEMENT_HEADER_CODE = "AK10"
STATEMENT_DETAIL_CODE = "AK20"
STATEMENT_FILE_PREFIX = "lik84"
STATEMENT_FILE_SUFFIX = ".txt"

# Widths of the item staging table (characters).
ITEM_WIDTHS: dict[str, int] = {
    "cmpcode": 4,
    "custid": 32,
    "doctype": 32,
    "sourcesys": 32,
    "invoiceref": 32,
    "xactref": 32,
    "custref": 32,
    "extref5": 32,
    "docsubtype": 8,
    "docdesc": 48,
    "doccurr": 3,
    "homecurr": 3,
    "altcurr": 3,
}
ITEM_NOT_NULL: tuple[str, ...] = ("cmpcode", "custid", "doctype", "docnum", "docdate", "postdate")

# Retention defaults.
CLOSED_HISTORY_DAYS = 7
SNAPSHOT_HISTORY_DAYS = 31

# Outbound feeds tracked by the watermark table.
FEEDS: tuple[str, ...] = ("items", "settlements", "customers")
