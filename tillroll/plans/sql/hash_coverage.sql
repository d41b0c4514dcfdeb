-- uses: clean_members
-- Members and those carrying an email hash.
SELECT CAST(count(*) AS BIGINT) AS members, CAST(count(email_hash) AS BIGINT) AS with_email_hash
FROM clean_members
