-- builds on: appeal_events, appeals, note_events, account_events
-- Every event (keyed by a hash of what names it) linked to its appeal, note or account event and to its property;
-- events of cases missing from the appeal table are left out.
SELECT md5(concat(coalesce(length(CAST(e.case_key AS VARCHAR)) || ':' || CAST(e.case_key AS VARCHAR), '-'), coalesce(length(e.kind) || ':' || e.kind, '-'))) AS event_id,
       'appeal' AS from_kind, e.case_key AS from_id, a.property_key, e.kind, e.event_date
FROM appeal_events e JOIN appeals a ON a.case_key = e.case_key
UNION ALL
SELECT md5(concat(coalesce(length(CAST(property_key AS VARCHAR)) || ':' || CAST(property_key AS VARCHAR), '-'), coalesce(length(CAST(notes_key AS VARCHAR)) || ':' || CAST(notes_key AS VARCHAR), '-'), coalesce(length(CAST(note_seq AS VARCHAR)) || ':' || CAST(note_seq AS VARCHAR), '-'))), 'note', notes_key, property_key, 'note', event_date
FROM note_events
UNION ALL
SELECT md5(coalesce(length(CAST(event_id AS VARCHAR)) || ':' || CAST(event_id AS VARCHAR), '-')), 'account', event_id, property_key, event_code, event_date FROM account_events
