-- Known agents of each account from 2020 to 2025.
WITH dir AS (
    SELECT DISTINCT DWAGNKEY AS agent_key, nullif(trim(DWAGENT), '') AS company_name,
           nullif(trim(concat(Address1, Address2)), '') AS delivery_line,
           nullif(trim(City), '') AS city, nullif(trim(DWPOSTAL), '') AS postal_code
    FROM code_record WHERE RecordKind = 'tax_agent'
), app AS (
    SELECT DISTINCT AgentKey AS agent_key, PropertyKey AS property_key,
           CAST(try_strptime(left(trim(BeginningTs), 8), '%Y%m%d') AS DATE) AS effective_date,
           CASE WHEN regexp_full_match(trim(ApplicationReceivedDate), '[0-9]{8}') THEN CAST(try_strptime(trim(ApplicationReceivedDate), '%Y%m%d') AS DATE) END AS application_date,
           CASE WHEN regexp_full_match(trim(AgentEndDate), '[0-9]{8}') THEN CAST(try_strptime(trim(AgentEndDate), '%Y%m%d') AS DATE) END AS end_date,
           coalesce(upper(trim(AgentReceivesInfoFromJurisdictions)) = 'T', false) AS mail_from_units,
           coalesce(upper(trim(AgentReceivesInfoFromArb)) = 'T', false) AS mail_from_board,
           coalesce(upper(trim(AgentReceivesInfoFromCad)) = 'T', false) AS mail_from_district,
           coalesce(upper(trim(AgentNegotiatesTaxMatters)) = 'T', false) AS may_settle,
           coalesce(upper(trim(AgentReceivesConfidentialInfo)) = 'T', false) AS may_see_confidential,
           coalesce(upper(trim(AgentFilesNoticeOfProtest)) = 'T', false) AS may_protest,
           nullif(trim(OtherAgentRole), '') AS comment
    FROM property_record WHERE RecordKind = 'account_agent'
)
, acc AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey AS property_key, OwnerKey AS owner_key
    FROM appraisal_account WHERE TRY_CAST(trim(TaxYear) AS INTEGER) BETWEEN 2020 AND 2025 AND OwnerKey <> 0
)
SELECT acc.year, acc.property_key, acc.owner_key, app.agent_key, app.* EXCLUDE (agent_key, property_key)
FROM acc JOIN app USING (property_key) WHERE app.agent_key IN (SELECT agent_key FROM dir)
