-- Lines equal to "23" recoded as "123+++++".
SELECT line_id, '123+++++' AS value FROM socket_lines WHERE line = '23'
