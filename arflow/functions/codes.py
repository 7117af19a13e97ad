"""Decoding of ledger codes into customer ids, source systems, masks, terms and statuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from arflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: Mapping[str, object]) -> Column:
    """A constant map column built from a small Python mapping."""
    items: list[Column] = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def map_values(c: Column | str, mapping: Mapping[str, object], default: Column | object = None) -> Column:
    """Replace values by a mapping; unmapped values take ``default`` (a column or a constant)."""
    looked_up = F.try_element_at(literal_map(mapping), _col(c))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(_col(c).isin(list(mapping)), looked_up).otherwise(fallback)


def customer_id(code: Column | str) -> Column:
    """Customer id of an element code.

    Codes of the verbatim prefix are kept whole; a client caption (characters 10-12 equal to
    '000') gives the 6-character client number at characters 4-9; any other code gives the
    9-character caption at characters 4-12. Short codes simply give shorter (possibly empty) ids.
    """
    c = _col(code)
    return (
        F.when(c.startswith(config.VERBATIM_CODE_PREFIX), c)
        .when(F.substring(c, 10, 3) == config.CLIENT_CAPTION, F.substring(c, 4, 6))
        .otherwise(F.substring(c, 4, 9))
    )


def parent_id(code: Column | str) -> Column:
    """Parent customer id of an element code: the client of a caption, else NULL."""
    c = _col(code)
    return (
        F.when(c.startswith(config.VERBATIM_CODE_PREFIX), F.lit(None).cast("string"))
        .when(F.substring(c, 10, 3) == config.CLIENT_CAPTION, F.lit(None).cast("string"))
        .otherwise(F.substring(c, 4, 6))
    )


def source_system(doccode: Column | str, el5: Column | str,
                  invoice_codes: tuple[str, ...] = config.INVOICE_DOCCODES) -> Column:
    """Source system of a document: invoices by element prefix, everything else the ledger."""
    prefix = F.substring(_col(el5), 1, 3)
    by_prefix = map_values(prefix, config.SOURCE_SYSTEMS, config.SOURCE_SYSTEM_UNKNOWN)
    return F.when(_col(doccode).isin(list(invoice_codes)), by_prefix).otherwise(
        F.lit(config.SOURCE_SYSTEM_LEDGER)
    )


def original_mask(doccode: Column | str) -> Column:
    """1 when the document code carries an original amount, else 0."""
    d = _col(doccode)
    keep = d.startswith(config.ORIGINAL_AMOUNT_PREFIX) | d.isin(list(config.ORIGINAL_AMOUNT_DOCCODES))
    return F.when(keep, F.lit(1)).otherwise(F.lit(0))


def has_alternate_view(cmpcode: Column | str, grpcode: Column | str) -> Column:
    """True when the line's currency group gives it an alternate-currency view.

    Companies starting with 'U' (home USD) have one for group CAD; the others for group USE.
    """
    us_company = _col(cmpcode).startswith("U")
    g = _col(grpcode)
    return F.coalesce(
        F.when(us_company, g == "CAD").otherwise(g == "USE"), F.lit(False)
    )


def home_currency(cmpcode: Column | str,
                  companies: Mapping[str, tuple[str, str]] = config.COMPANY_CURRENCIES) -> Column:
    return F.try_element_at(literal_map({k: v[0] for k, v in companies.items()}), _col(cmpcode))


def dual_currency(cmpcode: Column | str,
                  companies: Mapping[str, tuple[str, str]] = config.COMPANY_CURRENCIES) -> Column:
    return F.try_element_at(literal_map({k: v[1] for k, v in companies.items()}), _col(cmpcode))


def normalize(home_value: Column | str, dual_value: Column | str, home_cur: Column | str,
              norm_cur: str = "USD") -> Column:
    """The amount in the normalising currency: home when home is that currency, else dual."""
    return F.when(_col(home_cur) == norm_cur, _col(home_value)).otherwise(_col(dual_value))


def digits_to_int(text: Column) -> Column:
    """An integer from a string of digits only; NULL for anything else (signs, blanks, empty)."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def terms_code(terms: Column | str, credit_ref: Column | str) -> Column:
    """Payment-terms code of an element version.

    'Dnnn' gives nnn (NULL when those characters are not digits); '00LL' is decoded from the
    credit reference (unknown references give -1); anything else, NULL included, gives -1.
    """
    t = _col(terms)
    linked = map_values(credit_ref, config.CREDIT_REF_TERMS, config.TERMS_NONE)
    return (
        F.when(t.startswith("D"), digits_to_int(F.substring(t, 2, 3)))
        .when(t == config.LINKED_TERMS_VALUE, linked.cast("int"))
        .otherwise(F.lit(config.TERMS_NONE))
    )


def account_status(status: Column | str) -> Column:
    """ACTIVE decodes to NULL, CANCEL to 'C', CREDIT HOLD to 'H'; other values pass through."""
    s = _col(status)
    return map_values(s, config.ACCOUNT_STATUS, s).cast("string")


def bond_type(credit_ref: Column | str) -> Column:
    """Bond-type letter of a credit reference, NULL when unknown."""
    return map_values(credit_ref, config.BOND_TYPES, None).cast("string")
