-- Per game share of shots in the paint (non-restricted), mid-range and the corner threes.
SELECT game_id,
  nullif(count(*) FILTER (WHERE shot_zone_basic = 'In The Paint (Non-RA)'), 0) / count(*) AS paint_share,
  nullif(count(*) FILTER (WHERE shot_zone_basic = 'Mid-Range'), 0) / count(*) AS mid_range_share,
  nullif(count(*) FILTER (WHERE shot_zone_basic IN ('Left Corner 3', 'Right Corner 3')), 0) / count(*) AS corner_3_share
FROM shots GROUP BY game_id
