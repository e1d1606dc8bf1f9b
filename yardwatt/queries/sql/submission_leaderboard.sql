-- Each terminal's teams ranked by the best of their first five files.
-- uses: score_submissions
WITH counted AS (
    SELECT submission_id, count(*) OVER team AS files_sent
    FROM submissions
    WINDOW team AS (PARTITION BY terminal_id, team_id)
    QUALIFY row_number() OVER (team ORDER BY submitted_at, submission_id) <= 5
),
best AS (
    SELECT *, (round(combined_score, 6), round(mae_peak, 6), submission_id) AS merit
    FROM score_submissions JOIN counted USING (submission_id)
    WHERE combined_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY terminal_id, team_id ORDER BY merit) = 1
)
SELECT
    terminal_id,
    team_id,
    row_number() OVER (PARTITION BY terminal_id ORDER BY merit)::INT AS team_rank,
    submission_id, mae_all, mae_peak, pinball_p90, combined_score, files_sent
FROM best
