-- Run verdicts: accepted files and the reason for every other file.
SELECT workbook_id, batch_id, arg_pos, kind, accepted, reason FROM verdicts
