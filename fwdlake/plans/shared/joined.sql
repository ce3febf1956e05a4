-- uses: timed, known
SELECT * FROM timed JOIN known USING (pd_id)
