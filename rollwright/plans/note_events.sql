-- One event per property and note about it: subject and stitched body, cut to 500 characters.
WITH p AS (
    SELECT DISTINCT PropertyKey, NotesKey FROM property_year
    WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) BETWEEN 2020 AND 2025 AND NotesKey <> 0
), n AS (
    SELECT DISTINCT NotesKey, concat_ws(' ', nullif(trim(NoteRemark), ''), nullif(trim(NOTRM2), '')) AS remarks
    FROM note_record WHERE RecordKind = 'note' AND trim(NoteSource) = 'PRPC'
), h AS (
    SELECT DISTINCT NotesKey, NoteSeq, Subject, CreatedBy, CreatedOn FROM note_record WHERE RecordKind = 'note_header'
), d AS (
    SELECT NotesKey, NoteSeq, string_agg(NoteText, '' ORDER BY NDTSEQ) AS body
    FROM (SELECT DISTINCT NotesKey, NoteSeq, NDTSEQ, NoteText FROM note_record WHERE RecordKind = 'note_detail') GROUP BY ALL
)
SELECT PropertyKey AS property_key, NotesKey AS notes_key, NoteSeq AS note_seq,
       nullif(trim(left(concat_ws(' - ', nullif(trim(Subject), ''), nullif(body, '')), 500)), '') AS text,
       CASE WHEN regexp_full_match(trim(CreatedOn), '[0-9]{8}') THEN CAST(try_strptime(trim(CreatedOn), '%Y%m%d') AS DATE) END AS event_date,
       nullif(trim(CreatedBy), '') AS created_by, nullif(remarks, '') AS remarks
FROM p JOIN n USING (NotesKey) JOIN h USING (NotesKey) LEFT JOIN d USING (NotesKey, NoteSeq)
