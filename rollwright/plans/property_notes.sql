-- Both remarks of each property's field card in 2025, as stored; blank ones give no note.
WITH p AS (
    SELECT DISTINCT PropertyKey, NotesKey FROM property_year WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) = 2025 AND NotesKey <> 0
), r AS (
    SELECT DISTINCT NotesKey, 'NoteRemark' AS remark_column, NoteRemark AS content FROM note_record WHERE RecordKind = 'note'
    UNION ALL
    SELECT DISTINCT NotesKey, 'NOTRM2', NOTRM2 FROM note_record WHERE RecordKind = 'note'
)
SELECT PropertyKey AS property_key, NotesKey AS notes_key, remark_column, content FROM p JOIN r USING (NotesKey) WHERE trim(content) <> ''
