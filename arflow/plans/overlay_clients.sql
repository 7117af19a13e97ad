-- Customer rows of second-source clients joined to their trailing-12-month revenue.
WITH rows AS (
SELECT trim(c.client_number) AS custid, trim(c.client_name) AS name,
       trim(c.client_address_line_1) AS add1, trim(c.client_address_line_2) AS add2,
       trim(c.client_address_line_3) AS add3, trim(c.client_city) AS city,
       trim(c.client_province) AS stateprov, trim(c.client_country) AS country,
       trim(c.client_postal_code) AS postcode,
       CAST(try_strptime(CAST(c.client_start_date AS VARCHAR), '%Y%m%d') AS DATE) AS createdate,
       TRY_CAST(TRY_CAST(trim(c.payment_terms) AS INTEGER) AS TINYINT) AS terms,
       CAST(c.credit_lim_per_client AS DECIMAL(20, 2)) AS creditlim,
       r.roll_12_mth_rev AS ttmrev,
       trim(c.salesforce_service_id) AS sfid, trim(c.corporate_code) AS corpcode,
       CAST(try_strptime(CAST(c.credit_limit_date AS VARCHAR), '%Y%m%d') AS DATE) AS crlimdate,
       trim(c.prev_co_no) AS prevco, trim(c.sic_code) AS sic, trim(c.primary_ccst) AS cst,
       trim(c.cdn_name) AS csm, trim(c.cdn_title) AS msd, trim(c.us_name) AS sc,
       trim(c.bond_sign_status) AS waivertype, trim(c.inv_currency) AS invcurr,
       trim(c.credit_code) AS creditcode, trim(c.lang_cd) AS language, trim(c.parent_code) AS parent,
       trim(c.remarks_1) AS remarks1, trim(c.remarks_2) AS remarks2
FROM gql_client c JOIN gql_revenue r ON r.client_number = c.client_number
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
       creditlim,
       ttmrev,
       sfid,
       corpcode,
       crlimdate,
       CAST(NULL AS VARCHAR) AS acctstat,
       CAST(NULL AS VARCHAR) AS accttype,
       CAST(NULL AS VARCHAR) AS bondtype,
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
       CAST(NULL AS TINYINT) AS remitto,
       remarks1,
       remarks2
FROM rows
