WITH sides AS (
    SELECT home_team AS team_name, home_team_goal AS goals_for, away_team_goal AS goals_against
    FROM match_table WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
    UNION ALL
    SELECT away_team, away_team_goal, home_team_goal
    FROM match_table WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
),
totals AS (
    SELECT
        team_name,
        count(*) AS matches_played,
        CAST(sum(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END)
             AS BIGINT) AS total_points,
        CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_diff
    FROM sides
    GROUP BY team_name
)
SELECT
    team_name, matches_played, total_points, goal_diff,
    CAST(rank() OVER (ORDER BY total_points DESC NULLS LAST, goal_diff DESC NULLS LAST) AS INTEGER) AS rank_pos
FROM totals
