-- Customer rows of second-source accounts: id is client number plus account, parent the client.
WITH rows AS (
SELECT a.client_number || a.client_account AS custid, trim(a.client_name) AS name,
       trim(a.address_1) AS add1, trim(a.address_2) AS add2, trim(a.address_3) AS add3,
       trim(a.city) AS city, trim(a.province) AS stateprov, trim(a.country) AS country,
       trim(a.post_code) AS postcode,
       CAST(try_strptime(CAST(a.date_acct_open AS VARCHAR), '%Y%m%d') AS DATE) AS createdate,
       TRY_CAST(TRY_CAST(trim(c.payment_terms) AS INTEGER) AS TINYINT) AS terms,
       trim(c.salesforce_service_id) AS sfid, trim(c.corporate_code) AS corpcode,
       trim(a.account_status) AS acctstat, trim(a.account_type) AS accttype, trim(a.bond_type) AS bondtype,
       trim(c.prev_co_no) AS prevco, trim(c.sic_code) AS sic, trim(c.primary_ccst) AS cst,
       trim(c.cdn_name) AS csm, trim(c.cdn_title) AS msd, trim(c.us_name) AS sc,
       trim(c.bond_sign_status) AS waivertype, trim(c.inv_currency) AS invcurr,
       trim(c.credit_code) AS creditcode, trim(c.lang_cd) AS language, trim(a.client_number) AS parent,
       TRY_CAST(TRY_CAST(trim(a.remitto_add) AS INTEGER) AS TINYINT) AS remitto
FROM gql_account a JOIN gql_client c ON c.client_number = a.client_number
)
SELECT custid,
       name,
       add1,
       add2,
       add3,
       city,
       stateprov,
       country,
       postcode,
       createdate,
       terms,
       CAST(NULL AS DECIMAL(20, 2)) AS creditlim,
       CAST(NULL AS DECIMAL(20, 2)) AS ttmrev,
       sfid,
       corpcode,
       CAST(NULL AS DATE) AS crlimdate,
       acctstat,
       accttype,
       bondtype,
       prevco,
       sic,
       cst,
       csm,
       msd,
       sc,
       waivertype,
       invcurr,
       creditcode,
       language,
       parent,
       remitto,
       CAST(NULL AS VARCHAR) AS remarks1,
       CAST(NULL AS VARCHAR) AS remarks2
FROM rows
