-- Flat and stepped points of every letter and digit pair that matches.
SELECT * FROM (VALUES
    ('A', 'A1', 800.00, 800.00), ('A', 'A2', 760.00, 760.00), ('A', 'A3', 720.00, 720.00), ('A', 'A4', 680.00, 680.00), ('A', 'A5', 640.00, 640.00),
    ('B', 'B1', 650.00, 650.00), ('B', 'B2', 585.00, 617.50), ('B', 'B3', 585.00, 585.00), ('B', 'B4', 585.00, 552.50), ('B', 'B5', 585.00, 520.00),
    ('C', 'C1', 500.00, 500.00), ('C', 'C2', 450.00, 475.00), ('C', 'C3', 450.00, 450.00), ('C', 'C4', 450.00, 425.00), ('C', 'C5', 450.00, 400.00),
    ('D', 'D1', 250.00, 250.00), ('D', 'D2', 225.00, 237.50), ('D', 'D3', 225.00, 225.00), ('D', 'D4', 225.00, 212.50), ('D', 'D5', 225.00, 200.00),
    ('E', 'E1', 100.00, 100.00), ('E', 'E2', 90.00, 95.00), ('E', 'E3', 90.00, 90.00), ('E', 'E4', 90.00, 85.00), ('E', 'E5', 90.00, 80.00)
) AS t(g, sg, flat_pts, stepped_pts)
