-- uses: action_opportunities
SELECT * FROM action_opportunities WHERE priority_rank <= 10 ORDER BY priority_rank
